"""Tests for extracting from inventories instead of directory listings, and pruning batch output."""

import re

import pytest

from foliovec.operators.extraction import Extractor
from foliovec.operators.pruning import prune_folder
from foliovec.sources.inventory import read_inventory
from tests.files import manifest, npy, pdf, random_image
from tests.helpers import at, make_df, load, sorted_tuples, values

REPORT = "key string, last_modified_date timestamp, size bigint, is_latest boolean"


def test_extracts_only_changes_between_inventories(spark, tmp_path, monkeypatch):
    def extract(day, *objects):
        report_path = str(tmp_path / f"report-{day}")
        make_df(spark, REPORT, objects).write.parquet(report_path)
        changes_df = extractor.extract_changes(
            str(input_dir), read_inventory(spark, report_path, "in/")
        )
        return values(changes_df, "path", "change")

    monkeypatch.delattr("foliovec.operators.extraction.list_folder")
    input_dir = tmp_path / "in"
    extractor = Extractor(spark, str(tmp_path / "out"))
    input_dir.mkdir()
    for name in "abcd":
        (input_dir / f"{name}.pdf").write_bytes(pdf([random_image(0)]))
    a, b, c, d = ((f"in/{name}.pdf", at(0), 10, True) for name in "abcd")
    ignored_objects = [
        ("in/", at(0), 0, True),
        ("inbox/x.pdf", at(0), 1, True),
        (*d[:3], False),
    ]
    assert extract(1, a, b, c, *ignored_objects) == [
        (f"{name}.pdf", "added") for name in "abc"
    ]
    expected_changes = [("b.pdf", "modified"), ("c.pdf", "removed"), ("d.pdf", "added")]
    assert extract(2, a, ("in/b.pdf", at(0), 11, True), d) == expected_changes
    assert extractor.inventory_log.changes(
        extractor.inventory_log.seen.read()
    ).isEmpty()
    assert values(extractor.inventory_log.seen.read(), "size") == [10, 10, 11]
    assert values(extractor.manifest_log.read(), "pdf_name") == [
        "a",
        "b",
        "b",
        "c",
        "d",
    ]


def test_pruning_requires_input_dir_and_leaves_source_files_unchanged(spark, tmp_path):
    input_dir, output_dir, pruned_dir = (
        tmp_path / name for name in ("in", "out", "pruned")
    )
    retained_files = {
        ".a_metadata.json": manifest(".a", 1),
        ".a_page_1.npy": b"",
        "notes.txt": b"mine",
    }
    all_files = retained_files | {
        ".a_page_2.npy": npy([[1]]),
        "b_page_1.npy": npy([[1]]),
    }
    output_dir.mkdir()
    for name, content in all_files.items():
        (output_dir / name).write_bytes(content)
    with pytest.raises(FileNotFoundError):
        prune_folder(spark, str(input_dir), str(output_dir), str(pruned_dir))
    (input_dir / "deep").mkdir(parents=True)
    (input_dir / "deep" / ".a.PDF").touch()
    prune_folder(spark, str(input_dir), str(output_dir), str(pruned_dir))
    for folder, expected in ((output_dir, all_files), (pruned_dir, retained_files)):
        assert {path.name: path.read_bytes() for path in folder.iterdir()} == expected
