"""A complete set of small, synthetic input tables covering every kind of edge-case row.

All names and contents are fictional, and the corrupt files are intentional. Timestamps have low
cardinality so that ties are common, and the data is skewed: one document holds a third of the rows.
"""

import random
from math import inf, nan

import numpy as np

from tests.files import bmp, manifest, npy, pdf, random_image, png
from tests.helpers import at, append_table_file

COLLECTIONS = [
    ("pages_main", 128, "COSINE"),
    ("pages_archive", 128, "COSINE"),
    ("pages_trial", 128, "COSINE"),
    ("pages_spare", 128, "COSINE"),
    ("narrow", 4, "COSINE"),
    ("unscaled", 128, "DOT"),
    ("", 128, "COSINE"),
]
TARGET_COLLECTIONS = (
    [name for name, _, _ in COLLECTIONS] + ["pages_main"] * 6 + ["Pages_Main", "a/b=ü*"]
)
DOCUMENT_IDS = ["inbox"] * 6 + [None, "", " ", "a", "A", "a ", "é", "é", "￮", "😀"]
BLANK_PAGE_VECTOR = [0.25] * 128


def write_edge_case_tables(data_dir, seed=0):
    rng = random.Random(seed)
    points, pages = _points(rng), _page_matrices(rng)
    tables = {
        "vector_collections": COLLECTIONS,
        "points": points,
        "point_writes": _with_duplicates(rng, _point_writes(rng, points)),
        "delete_requests": _with_duplicates(rng, _delete_requests(rng)),
        "page_matrices": _with_duplicates(rng, pages),
        "search_queries": _search_queries(rng, points),
        "relevance_labels": _relevance_labels(rng, pages),
        "uploads": _with_duplicates(rng, _uploads(rng)),
        "page_rasters": _page_rasters(rng),
        "folder_files": _FOLDER_FILES,
        "file_requests": list(enumerate(_REQUESTED_PATHS)),
        "export_files": _EXPORT_FILES,
        "vector_searches": _vector_searches(random.Random(seed)),
    }
    for name, rows in tables.items():
        shuffled = rng.sample(rows, len(rows))
        append_table_file(data_dir, name, shuffled[::2])
        append_table_file(data_dir, name, shuffled[1::2])


def _with_duplicates(rng, rows):
    return rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)


def _random_timestamp(rng):
    return at(rng.choice([0, 0.75, 17, 18.5, 23.99, 24, 50, 51, 90]))


def _vector(rng, size=128):
    return [rng.randint(-32, 32) / 64 for _ in range(size)]


def _edge_case_vector(rng):
    tail = [1.0] * 126
    edge_cases = [
        [],
        [0.0] * 128,
        [1.0, 0.0, 0.0, 2.0],
        [nan, 1.0, *tail],
        [1.0, -inf, *tail],
    ]
    signed_zeros = [[0.0, 1.0, *tail], [-0.0, 1.0, *tail]]
    return rng.choice(
        [*edge_cases, *signed_zeros, [None, 1.0, *tail], [1.0, None, *tail]]
    )


def _random_payload(rng):
    return {
        "document_id": rng.choice(DOCUMENT_IDS),
        "filename": rng.choice(["a.pdf", "a.pdf", "b.png", "", None]),
        "page_number": rng.choice([1, 1, 2, 3, 0, -1, 9, None]),
        "total_pages": rng.choice([3, 3, 3, 1, 0, -2, None]),
        "file_type": rng.choice(["pdf", "pdf", "image", "PDF", "", None]),
        "tokens_per_page": rng.choice([1024, 2_000_000_000, 0, None]),
        "embedding_dimension": rng.choice([128, 128, 64, None]),
    }


def _points(rng):
    shared_vectors = [_vector(rng) for _ in range(12)]
    populated_collections = [
        name
        for name in TARGET_COLLECTIONS
        if name not in ("pages_spare", "Pages_Main", "a/b=ü*")
    ]
    points = {}
    for _ in range(330):
        collection = rng.choice([*populated_collections, "pages_trial", "unlisted"])
        key = collection, f"{rng.choice('pPé😀')}{rng.randrange(60)}"
        vector = rng.choice(
            [
                BLANK_PAGE_VECTOR,
                BLANK_PAGE_VECTOR,
                _vector(rng),
                _vector(rng),
                rng.choice(shared_vectors),
            ]
        )
        points[key] = _random_payload(rng) | {
            "vector": _edge_case_vector(rng) if rng.random() < 0.2 else vector
        }
    chain_vectors = [_vector(rng) for _ in range(31)]
    vector_in_20_docs = _vector(rng)
    vector_in_21_docs = _vector(rng)
    vectors_by_document = {
        f"edition {n * 7 % 30}": chain_vectors[n : n + 2] for n in range(30)
    }
    vectors_by_document |= {f"kin {n}": [vector_in_20_docs] * 2 for n in range(20)}
    vectors_by_document |= {f"stranger {n}": [vector_in_21_docs] for n in range(21)}
    for document_id, vectors in vectors_by_document.items():
        for page, vector in enumerate(vectors, 1):
            page_metadata = {
                "filename": "e.pdf",
                "page_number": page,
                "total_pages": len(vectors),
            }
            point = (
                _random_payload(rng)
                | page_metadata
                | {"document_id": document_id, "vector": vector}
            )
            points["pages_main", f"{document_id}/{page}"] = point
            if document_id.endswith("1"):
                points["pages_archive", f"copy of {document_id}/{page}"] = point
    return [
        {"collection_name": c, "point_id": p} | point
        for (c, p), point in points.items()
    ]


def _point_writes(rng, points):
    writes = []
    for write_id in range(200):
        existing_point = rng.choice(points)
        key = rng.choice(
            [
                (existing_point["collection_name"], existing_point["point_id"]),
                (rng.choice(TARGET_COLLECTIONS), f"new {rng.randrange(9)}"),
                ("pages_main", "rewritten all the time"),
            ]
        )
        vector = rng.choice(
            [
                None,
                _edge_case_vector(rng),
                BLANK_PAGE_VECTOR,
                existing_point["vector"],
                *[_vector(rng)] * 3,
            ]
        )
        write = {
            "write_id": write_id,
            "written_at": _random_timestamp(rng),
            "vector": vector,
        }
        writes.append(
            write
            | {"collection_name": key[0], "point_id": key[1]}
            | _random_payload(rng)
        )
    return writes


def _delete_requests(rng):
    document_ids = [
        document_id for document_id in DOCUMENT_IDS if document_id is not None
    ]
    document_ids += ["upload-3", "upload-8", "unknown", "edition 7"]
    return [
        (
            n,
            _random_timestamp(rng),
            rng.choice(TARGET_COLLECTIONS),
            rng.choice(document_ids),
        )
        for n in range(30)
    ]


def _random_matrix(rng, size=128):
    return [_vector(rng, size) for _ in range(rng.randint(1, 5))]


def _edge_case_matrices(rng):
    token = _vector(rng)
    malformed = [
        None,
        [],
        [[]],
        [None],
        [token, None],
        [token, token[:5]],
        [[nan], [1.0, 2.0]],
    ]
    non_finite = [[token, [value, *token[1:]]] for value in (None, nan, inf)] + [
        [[nan, 1.0]]
    ]
    degenerate = [[[0.0] * 128], [token, [-value for value in token]], [token] * 3]
    return [
        *malformed,
        *non_finite,
        *degenerate,
        _random_matrix(rng, 64),
        [[0.1] * 3] * 7,
    ]


def _page_matrices(rng):
    filenames = ["a.pdf", "dir/a.PDF", "a.b.png", ".hidden", "b.", "dir/", "../up.pdf"]
    filenames.append("ü [1]%20,*.pdf")
    edge_cases, pages = _edge_case_matrices(rng), []
    for run_id in range(60):
        page_numbers = rng.choice(
            [[1], [1, 2], [1, 2, 3], [1, 2, 3], [2, 3], [0, 1], [1, 3]]
        )
        page_numbers = range(1, 61) if run_id == 0 else page_numbers
        run = {
            "run_id": run_id,
            "document_id": rng.choice(["inbox", "inbox", ""]),
            "filename": rng.choice(
                [*filenames, f"own {run_id}{'é' * 150 * (run_id % 2)}.pdf"]
            ),
            "encoder": rng.choice(["enc-a", "enc-a", "enc-b", "enc-b", "enc-c"]),
        }
        for page_number in page_numbers:
            page = {
                "page_number": page_number,
                "total_pages": len(page_numbers) + (run_id > 0 and rng.random() < 0.1),
                "file_type": rng.choice(["pdf", "image"]),
                "device": rng.choice(["cpu", "cuda"]),
                "embedded_at": _random_timestamp(rng),
                "embeddings": rng.choice(
                    [_random_matrix(rng), _random_matrix(rng), [BLANK_PAGE_VECTOR]]
                ),
            }
            if run_id and edge_cases and rng.random() < 0.25:
                page["embeddings"] = edge_cases.pop()
            pages.append(run | page)
    return pages


def _search_queries(rng, points):
    point_matrices = [[point["vector"]] for point in rng.sample(points, 8)]
    matrices = [
        *[[BLANK_PAGE_VECTOR]] * 6,
        *point_matrices,
        *(_random_matrix(rng) for _ in range(12)),
        *_edge_case_matrices(rng),
    ]
    return [
        {
            "query_id": query_id,
            "collection_name": rng.choice(
                [*TARGET_COLLECTIONS, "pages_spare", "unlisted"]
            ),
            "top_k": rng.choice([None, None, 0, -1, 1, 3, 5000]),
            "filter_file_type": rng.choice([None, None, None, "pdf", ""]),
            "filter_document_id": rng.choice(
                [None, None, None, None, "inbox", "", "unknown"]
            ),
            "embeddings": matrix,
        }
        for query_id, matrix in enumerate(matrices)
    ]


def _vector_searches(rng):
    return [
        {
            "search_id": search_id,
            "collection_name": rng.choice(
                ["unscaled"] * 6 + ["pages_main", "unlisted"]
            ),
            "top_k": rng.choice([None, None, 0, -1, 1, 3, 5000]),
            "filter_file_type": rng.choice([None, None, None, "pdf", ""]),
            "filter_document_id": rng.choice(
                [None, None, None, None, "inbox", "", "unknown"]
            ),
            "vector": rng.choice(
                [None, [0.0] * 128, _edge_case_vector(rng), *[_vector(rng)] * 3]
            ),
        }
        for search_id in range(60)
    ]


def _relevance_labels(rng, pages):
    keys = [(page["run_id"], page["page_number"]) for page in pages] + [(999, 1)] * 9
    grades = [None, 0, 0, 1, 2, 3]
    return [
        (n, rng.randrange(45), *rng.choice(keys), rng.choice(grades))
        for n in range(1200)
    ]


def _uploads(rng):
    scanned_pdf = pdf([random_image(1), random_image(2, 20, 33, 1), random_image(1)])
    pdfs = [
        scanned_pdf,
        pdf([np.zeros((3, 3, 3), np.uint8)]),
        pdf([random_image(3)]),
        pdf([random_image(4)] * 2),
    ]
    images = [png(random_image(n, channels=n)) for n in (1, 2, 3, 4)]
    images += [
        bmp(random_image(5)),
        png(random_image(6, channels=1) % 4, palette=bytes(range(12))),
    ]
    corrupt_files = [
        None,
        b"",
        b"<html></html>",
        scanned_pdf[:-9],
        pdf([]),
        images[0][:-5],
        images[4][:-1],
    ]
    corrupt_files.append(pdf([random_image(7)] * 3, damaged_page=2))
    filenames_by_route = {
        "pdf": ["a.pdf", "B.PDF", ".pdf", "dir.png/ü.Pdf"],
        "image": ["a.png", "b.JPG", "c.jpeg", ".bmp", "d.tiff", "e.webp"],
    }
    edge_case_filenames = [
        None,
        "",
        "pdf",
        "a.pdf ",
        "a.pdf\n",
        "a.tif",
        "a.TİFF",
        "a.",
        "a.png/",
    ]
    edge_case_filenames += ["a.png", "a.pdf"]
    long_pdf_pages = [random_image(n, 2, 2) for n in range(150)]
    content_overrides = {
        0: scanned_pdf,
        1: pdf(long_pdf_pages),
        2: pdf(long_pdf_pages, damaged_page=140),
    }
    uploads = []
    for upload_id in range(120):
        route = (
            "pdf" if upload_id in content_overrides else rng.choice(["pdf", "image"])
        )
        valid_files = pdfs if route == "pdf" else images
        upload = {
            "upload_id": upload_id,
            "received_at": _random_timestamp(rng),
            "collection_name": rng.choice(TARGET_COLLECTIONS),
            "route": route,
            "filename": rng.choice(
                edge_case_filenames
                if rng.random() < 0.25
                else filenames_by_route[route]
            ),
            "document_id": rng.choice([*DOCUMENT_IDS, None, None]),
            "content": rng.choice(
                corrupt_files + pdfs + images if rng.random() < 0.4 else valid_files
            ),
        }
        if upload_id in content_overrides:
            upload |= {
                "collection_name": "pages_main",
                "filename": "a.pdf",
                "document_id": None,
            }
            upload["content"] = content_overrides[upload_id]
        uploads.append(upload)
    return uploads


def _page_rasters(rng):
    invalid_overrides = [
        {"color_mode": "rgb"},
        {"color_mode": None},
        {"width": None},
        {"width": 0, "pixels": b""},
        {"color_mode": "L", "width": -2, "height": -2, "pixels": bytes(4)},
        {"pixels": None},
        {"pixels": b"too short"},
        {
            "color_mode": "P",
            "width": 1,
            "height": 1,
            "pixels": b"\x01",
            "palette": bytes(5),
        },
        {
            "color_mode": "P",
            "width": 1,
            "height": 1,
            "pixels": b"\x00",
            "palette": None,
        },
    ]
    rasters = []
    for raster_id in range(90):
        mode, channels = rng.choice(
            [("L", 1), ("LA", 2), ("P", 1), ("RGB", 3), ("RGBA", 4)]
        )
        height, width = rng.choice([(1, 1), (16, 16), (5, 37), (40, 17)])
        raster = {
            "raster_id": raster_id,
            "scan_id": -1 if raster_id >= 60 else rng.randrange(30),
            "sheet_order": rng.choice([None, -3, 1, 1, 2, 70]),
            "color_mode": mode,
            "width": width,
            "height": height,
            "pixels": (
                random_image(raster_id, height, width, channels) * (raster_id % 9 > 0)
            ).tobytes(),
            "palette": rng.randbytes(769) if mode == "P" else None,
        }
        rasters.append(
            raster
            | (
                invalid_overrides[raster_id]
                if raster_id < len(invalid_overrides)
                else {}
            )
        )
    return rasters


_STEMS = ["done", "old", "gap", "cut", "stale", "bad json", "new"]
_STEMS += ["a_page_2", "x.pdf", "ü [1]%20,+"]
_OTHER_NAMES = [
    ".hidden.pdf",
    "_under.pdf",
    ".pdf",
    "UPPER.PDF",
    "sub/new.pdf",
    "no suffix",
    "*",
]
_OTHER_NAMES += ["y" * 245 + ".pdf"]
_FOLDER_FILES = [
    (path, at(10), pdf([random_image(n), random_image(n, 30, 4, 1)]))
    for n, path in enumerate([f"{stem}.pdf" for stem in _STEMS] + _OTHER_NAMES)
] + [
    ("long.pdf", at(10), pdf([random_image(n, 2, 2) for n in range(70)])),
    ("empty.pdf", at(10), b""),
    ("damaged.pdf", at(10), pdf([random_image(0)] * 3, damaged_page=3)),
    ("notes.txt.gz", at(10), b"not compressed at all"),
]
_REQUESTED_PATHS = [path for path, _, _ in _FOLDER_FILES] + ["done.pdf"] * 12
_REQUESTED_PATHS += ["DONE.pdf", "done.pdf ", "done", "*.pdf", "", "sub", "./done.pdf"]
_REQUESTED_PATHS += [
    "sub/../done.pdf",
    "/done.pdf",
    "sub//new.pdf",
    "done.pdf/",
    "done.pdf/x",
]
_REQUESTED_PATHS += ["x" * 300, "a\0b"]

_PAGE_NPY = npy(np.arange(256).reshape(2, 128) / 64)
_EXPORTS = {
    **{f"{stem}_metadata.json": manifest(stem, 2) for stem in _STEMS if stem != "new"},
    **{
        f"{stem}_page_{n}.npy": _PAGE_NPY
        for stem in _STEMS
        if stem != "gap"
        for n in (1, 2)
    },
    "gap_page_2.npy": _PAGE_NPY,
    "cut_page_2.npy": _PAGE_NPY[:-1],
    "stale_page_3.npy": _PAGE_NPY,
    "stale_page_999999999.npy": b"",
    "bad json_metadata.json": manifest("bad json", 2)[:-1],
    "_metadata.json": manifest('"quoted" \\ 😀', 1, pages=[]),
    "sub/deep_page_1.npy": _PAGE_NPY,
    "odd_page_1.npy": npy(np.zeros((1, 128))),
    "odd_page_2.npy": npy(np.ones((3, 64))),
    "odd_page_3.npy": npy([[inf] * 128, [-inf] * 128]),
    "odd_page_4.npy": npy(np.ones((2, 128)), "<f8"),
    "odd_page_5.npy": npy(np.ones((2, 128)), ">f4"),
    "odd_page_6.npy": npy(np.ones((128, 2)).T),
    "odd_page_7.npy": npy(np.ones(128)),
    "odd_page_8.npy": npy(np.ones((0, 128))),
    "odd_page_9.npy": _PAGE_NPY[:9],
    **{
        name: _PAGE_NPY
        for name in ("z_page_0.npy", "z_page_01.npy", "z_page_1234567890.npy")
    },
    "z_METADATA.json": manifest("z", 1),
    "trailing_metadata.json": manifest("trailing", 1) + b"{}",
    "listed_metadata.json": b"[" + manifest("listed", 1) + b"]",
    "latin_metadata.json": manifest("latin", 1).replace(b"latin", b"\xe9"),
    "quotes_metadata.json": manifest("quotes", 1).replace(b'"', b"'"),
    "number_metadata.json": manifest(7, 1),
    "zero_metadata.json": manifest("zero", 0),
    "text_metadata.json": manifest("text", 1, total_pages="1"),
    "shape_metadata.json": manifest("shape", 1, embedding_shape=[2]),
    "entry_metadata.json": manifest(
        "entry", 1, pages=[{"page": 1, "stats": {"min": 0.5}}]
    ),
    "null_metadata.json": manifest("null", 1, pages=None),
    "blank_metadata.json": b"",
}
_EXPORT_FILES = [
    (path, at(9 if path.startswith("old") else 10), content)
    for path, content in _EXPORTS.items()
]
