"""Tests for upload ingestion: stored points, responses and rejected uploads."""

from collections import defaultdict

import numpy as np
import pytest

from foliovec.media.encoders import PatchEncoder
from foliovec.media.toolkit import Toolkit
from foliovec.operators.ingest import get_responses_table, ingest, replace_documents
from foliovec.storage.collections import CollectionStore
from foliovec.storage.tables import KeyedTable
from tests.brute_force import uploads_with_status, stored_vector
from tests.files import pdf, random_image, png
from tests.helpers import (
    assert_same_rows,
    at,
    make_df,
    load,
    collect_rows,
    sorted_tuples,
    values,
)

ERROR_MESSAGES = {
    ("pdf", 400): "Only PDF files are supported",
    ("pdf", 500): "Failed to process document",
    (
        "image",
        400,
    ): "Only image files are supported: .png, .jpg, .jpeg, .bmp, .tiff, .webp",
    ("image", 500): "Failed to process image",
}


def upload(upload_id, document_id, page_count=None, collection="main", hour=0):
    """Build an upload row for a PDF with `page_count` pages, or for an image if it is None."""
    is_image = page_count is None
    return {
        "upload_id": upload_id,
        "received_at": at(hour),
        "collection_name": collection,
        "route": "image" if is_image else "pdf",
        "filename": "image1.png" if is_image else "document1.pdf",
        "document_id": document_id,
        "content": (
            png(random_image(0))
            if is_image
            else pdf([random_image(n) for n in range(page_count)])
        ),
    }


def document(row):
    return row["collection_name"], row["document_id"]


def without_generated_ids(result_df, uploads):
    """Assert that generated document ids are unique per upload, then replace them with None."""
    rows = collect_rows(result_df)
    provided_ids = {u["upload_id"]: u["document_id"] for u in uploads}
    id_pairs = {
        (row["upload_id"], row["document_id"])
        for row in rows
        if provided_ids[row["upload_id"]] is None and row["total_pages"]
    }
    generated_ids = {document_id for _, document_id in id_pairs}
    assert id_pairs and len(id_pairs) == len(generated_ids) == len(dict(id_pairs))
    assert not generated_ids & set(provided_ids.values())
    return [
        row | {"document_id": None} if row["document_id"] in generated_ids else row
        for row in rows
    ]


def expected_response(upload_row):
    is_accepted = upload_row["status_code"] == 200
    page_count = len(upload_row["pages"])
    description = (
        f"PDF with {page_count} pages" if upload_row["route"] == "pdf" else "image"
    )
    success_fields = {
        "document_id": upload_row["document_id"],
        "total_pages": page_count,
        "embedding_dimension": 128,
        "tokens_per_page": 16,
    }
    return {
        name: value if is_accepted else None for name, value in success_fields.items()
    } | {
        "upload_id": upload_row["upload_id"],
        "filename": upload_row["filename"],
        "status_code": upload_row["status_code"],
        "message": ERROR_MESSAGES.get((upload_row["route"], upload_row["status_code"]))
        or f"Successfully ingested {description}",
    }


def expected_points(uploads):
    passthrough_columns = ("upload_id", "collection_name", "document_id", "filename")
    return [
        {name: upload_row[name] for name in passthrough_columns}
        | {"page_number": page_number, "total_pages": len(upload_row["pages"])}
        | {"file_type": upload_row["route"], "vector": stored_vector(rgb)}
        for upload_row in uploads
        for page_number, rgb in enumerate(upload_row["pages"], 1)
    ]


def last_vector(upload_row):
    return (
        stored_vector(upload_row["pages"][-1], upload_row["distance"])
        if upload_row["pages"]
        else None
    )


def accepted_by_document(data_dir):
    uploads_by_document = defaultdict(list)
    for upload_row in uploads_with_status(data_dir):
        if upload_row["pages"] and upload_row["document_id"] is not None:
            uploads_by_document[document(upload_row)].append(upload_row)
    return uploads_by_document


def test_ingest_can_be_retried_after_response_write_fails(spark, store, monkeypatch):
    uploads_df = make_df(spark, "uploads", [upload(1, None, 3), upload(2, "b", 0)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "put", lambda *args: 1 / 0)
        ingest(store, uploads_df)
    points_before_retry = collect_rows(store.points())
    ingest(store, uploads_df)
    assert len(points_before_retry) == 3
    assert_same_rows(store.points(), points_before_retry)
    assert values(get_responses_table(store).read(), "upload_id", "status_code") == [
        (1, 200),
        (2, 500),
    ]


def test_upload_rejected_for_dimension_mismatch_succeeds_with_matching_encoder(
    spark, store
):
    store.create(make_df(spark, "vector_collections", [("wide", 1536, "COSINE")]))
    uploads_df = make_df(spark, "uploads", [upload(1, "a", 2, collection="wide")])
    ingest(store, uploads_df)
    assert values(get_responses_table(store).read(), "cause") == [
        "expected dim: 1536, got 128"
    ]
    ingest(store, uploads_df, Toolkit(encoder=PatchEncoder(side=8, dimension=1536)))
    assert values(
        get_responses_table(store).read(), "status_code", "tokens_per_page"
    ) == [(200, 4)]
    assert [len(vector) for vector in values(store.points(), "vector")] == [1536, 1536]


def test_replace_documents_is_idempotent(spark, store):
    ingest(store, make_df(spark, "uploads", [upload(1, "a", 5), upload(2, "other", 1)]))
    replacements = [
        upload(4, "a", 4, hour=1),
        upload(3, "a", 2, hour=2),
        upload(5, "a", 0, hour=3),
    ]
    for _ in range(2):
        replace_documents(store, make_df(spark, "uploads", replacements))
        assert values(store.points(), "document_id", "source_id") == [("a", 3)] * 2 + [
            ("other", 2)
        ]


def test_collection_rejects_different_encoder_with_same_dimension(spark, store):
    ingest(store, make_df(spark, "uploads", [upload(1, "a", 2)]))
    reopened_store = CollectionStore(spark, store.root)
    other_toolkit = Toolkit(encoder=PatchEncoder(side=8))
    ingest(
        reopened_store, make_df(spark, "uploads", [upload(2, "b", 2)]), other_toolkit
    )
    expected_error = "expected encoder: patches-16-4-128, got patches-8-4-128"
    assert values(get_responses_table(store).read(), "upload_id", "cause") == [
        (1, None),
        (2, expected_error),
    ]
    assert values(store.points(), "source_id") == [1, 1]
    with pytest.raises(ValueError, match=expected_error):
        store.require("main", encoder=other_toolkit.encoder.name)
