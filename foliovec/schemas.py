"""Explicit schemas for all input tables. Schemas are never inferred from the data."""

VECTOR_SIZE = 128
COSINE = "COSINE"
DOT = "DOT"

POINT_KEY = ["collection_name", "point_id"]
DOCUMENT_KEY = ["collection_name", "document_id"]
PAGE_KEY = ["run_id", "page_number"]

PAYLOAD_TYPES = {
    "document_id": "string",
    "filename": "string",
    "page_number": "int",
    "total_pages": "int",
    "file_type": "string",
    "tokens_per_page": "int",
    "embedding_dimension": "int",
}
PAYLOAD_COLUMNS = list(PAYLOAD_TYPES)

_PAYLOAD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in PAYLOAD_TYPES.items()
)

FILES_SCHEMA = "path string, modified_at timestamp, content binary"
INVENTORY_SCHEMA = "path string, modified_at timestamp, size bigint"
COLLECTIONS_SCHEMA = "collection_name string, vector_size int, distance string"
POINTS_SCHEMA = (
    f"collection_name string, point_id string, vector array<float>, {_PAYLOAD_SCHEMA}"
)

TABLE_SCHEMAS = {
    "uploads": (
        "upload_id bigint, received_at timestamp, collection_name string, route string, "
        "filename string, content_type string, document_id string, content binary"
    ),
    "folder_files": FILES_SCHEMA,
    "export_files": FILES_SCHEMA,
    "file_requests": "request_id bigint, file_name string",
    "page_rasters": (
        "raster_id bigint, scan_id bigint, sheet_order int, color_mode string, "
        "width int, height int, pixels binary, palette binary"
    ),
    "page_matrices": (
        "run_id bigint, page_number int, total_pages int, document_id string, filename string, "
        "file_type string, encoder string, device string, embedded_at timestamp, "
        "embeddings array<array<float>>"
    ),
    "vector_collections": COLLECTIONS_SCHEMA,
    "points": POINTS_SCHEMA,
    "point_writes": f"write_id bigint, written_at timestamp, {POINTS_SCHEMA}",
    "delete_requests": (
        "request_id bigint, requested_at timestamp, collection_name string, document_id string"
    ),
    "search_queries": (
        "query_id bigint, collection_name string, top_k int, filter_file_type string, "
        "filter_document_id string, embeddings array<array<float>>"
    ),
    "vector_searches": (
        "search_id bigint, collection_name string, top_k int, filter_file_type string, "
        "filter_document_id string, vector array<float>"
    ),
    "relevance_labels": (
        "label_id bigint, query_id bigint, run_id bigint, page_number int, grade int"
    ),
}
