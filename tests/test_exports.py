"""Test exporting matrices and manifests to files and reading export folders."""

import hashlib
import json

import numpy as np

from foliovec.operators import export_folders, exports
from foliovec.sources.folders import read_folder
from tests.files import manifest, npy
from tests.helpers import at, make_df, load, sorted_tuples, values


def page(run_id, page_number, filename, embeddings):
    return (
        run_id,
        page_number,
        2,
        "doc",
        filename,
        "pdf",
        "enc-a",
        "cpu",
        at(0),
        embeddings,
    )


def test_exports_use_standard_formats_and_report_skipped_runs(spark, tmp_path):
    pages = [
        page(1, 1, "a.pdf", [[9.0]]),
        page(2, 1, "../../a.pdf", [[1.0, 2.0], [3.0, 6.0]]),
        page(2, 2, "../../a.pdf", [[0.1, -0.0]] * 3),
        page(3, 1, "a.pdf", []),
    ]
    out_dir = tmp_path / "out"
    for export in (exports.export_matrices, exports.export_manifests):
        reports_dir = str(tmp_path / "reports" / export.__name__)
        skipped = export(
            make_df(spark, "page_matrices", pages), str(out_dir), reports_dir
        ).left_out
        expected_reasons = [(1, "shared_stem"), (3, "bad_page")]
        assert values(skipped, "run_id", "reason") == expected_reasons

    assert {path.name for path in tmp_path.iterdir()} == {"out", "reports"}
    assert {p.name for p in out_dir.iterdir()} == {
        "a_metadata.json",
        "a_page_1.npy",
        "a_page_2.npy",
    }
    assert (out_dir / "a_page_2.npy").read_bytes() == npy([[0.1, -0.0]] * 3)
    text = (out_dir / "a_metadata.json").read_text()
    metadata = json.loads(text)
    assert text.startswith('{\n  "pdf_name"')
    assert list(metadata) == [
        "pdf_name",
        "total_pages",
        "embedding_shape",
        "device",
        "pages",
    ]
    assert metadata["embedding_shape"] == [2, 2]
    assert metadata["pages"][0]["stats"] == {
        "min": 1,
        "max": 6,
        "mean": 3,
        "std": np.sqrt(3.5),
    }
    assert values(
        export_folders.get_export_status(read_folder(spark, str(out_dir))), "is_clean"
    ) == [True]


def test_invalid_files_are_quarantined(spark, store, tmp_path):
    contents = {
        "a_metadata.json": manifest("a", 2),
        "a_page_1.npy": npy(np.ones((2, 128))),
        "a_page_2.npy": b"",
        "a_page_3.npy": npy(np.ones((2, 128))),
        "b_metadata.json": b"{",
    }
    files = make_df(
        spark, "export_files", [(path, at(0), data) for path, data in contents.items()]
    )
    for _ in range(2):
        export_folders.load_matrices(store, "main", files)
    rejected = values(export_folders.refused_page_files(store).read(), "path", "reason")
    assert rejected == [("a_page_2.npy", "unreadable"), ("a_page_3.npy", "stale")]
    assert values(store.points(), "document_id", "page_number") == [("a", 1)]

    export_folders.read_manifests(files, str(tmp_path / "bad"))
    assert values(spark.read.parquet(str(tmp_path / "bad")), "path", "content") == [
        ("b_metadata.json", b"{")
    ]


def test_filesystem_unsafe_stems_round_trip(spark, tmp_path):
    stems = ["a\0b", "x" * 249, "x" * 249 + "y", "é" * 400]
    out_dir = str(tmp_path / "out")
    runs = [
        page(run_id, 1, f"{stem}.pdf", [[1.0]]) for run_id, stem in enumerate(stems)
    ]
    for export in (exports.export_matrices, exports.export_manifests):
        result = export(
            make_df(spark, "page_matrices", runs),
            out_dir,
            str(tmp_path / export.__name__),
        )
        assert values(result.written, "run_id") == [0, 1, 2, 3]
    status = export_folders.get_export_status(read_folder(spark, out_dir))
    assert values(status, "stem", "is_clean") == [(stem, True) for stem in stems]
