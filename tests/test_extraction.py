"""Test extracting a folder of PDFs into matrix files and manifests."""

import hashlib
import json
import os
import tracemalloc

import numpy as np
import pytest

from foliovec.operators import extraction
from foliovec.operators.extraction import Extractor
from foliovec.storage.files import Folder
from foliovec.storage.workspace import materialize
from tests import brute_force
from tests.files import pdf, random_image
from tests.helpers import index_by_key, make_df, load, plan_nodes, sorted_tuples, values


def folder_pdfs(data_dir):
    files = load(data_dir, "folder_files")
    return [
        file
        for file in files
        if "/" not in file["path"] and file["path"].endswith(".pdf")
    ]


def expected_matrices(content):
    return [
        brute_force.encode_page(page) for page in brute_force.pages_of("pdf", content)
    ]


def requested_files(data_dir):
    contents = {
        file["path"]: file["content"] for file in load(data_dir, "folder_files")
    }
    return [
        (request, contents.get(request["file_name"]))
        for request in load(data_dir, "file_requests")
    ]


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "in [box] 100%"
    (folder / "sub").mkdir(parents=True)
    (folder / "a.pdf").write_bytes(pdf([random_image(1), random_image(2)]))
    (folder / "_b.pdf").write_bytes(pdf([random_image(3)]))
    (folder / "bad.pdf").write_bytes(pdf([random_image(4)] * 2, damaged_page=2))
    (folder / "sub" / "a.pdf").write_bytes(pdf([random_image(5)]))
    return folder


def test_resume_regenerates_only_missing_or_stale_outputs(spark, inbox, tmp_path):
    def resume_and_list_extracted():
        return values(
            extractor.resume_folder(str(inbox)).filter("action = 'extracted'"), "path"
        )

    def get_output_mtimes():
        return {path.name: path.stat().st_mtime_ns for path in out_dir.iterdir()}

    out_dir = tmp_path / "out"
    extractor = Extractor(spark, str(out_dir))
    assert values(extractor.extract_folder(str(inbox)).unreadable, "path") == [
        "bad.pdf"
    ]
    initial_mtimes = get_output_mtimes()
    page_files = {"a_page_1.npy", "a_page_2.npy", "_b_page_1.npy"}
    assert set(initial_mtimes) == page_files | {"a_metadata.json", "_b_metadata.json"}
    assert initial_mtimes["a_metadata.json"] >= max(
        initial_mtimes[name] for name in page_files
    )
    assert np.array_equal(
        np.load(out_dir / "a_page_2.npy"), brute_force.encode_page(random_image(2))
    )
    assert (resume_and_list_extracted(), get_output_mtimes()) == ([], initial_mtimes)

    (out_dir / "a_page_2.npy").write_bytes(b"")
    assert resume_and_list_extracted() == ["a.pdf"]
    os.utime(out_dir / "_b_metadata.json", (0, 0))
    assert resume_and_list_extracted() == ["_b.pdf"]
    assert resume_and_list_extracted() == []


def test_files_that_share_a_stem_do_not_mix_their_pages(spark, inbox, tmp_path):
    requests = make_df(spark, "file_requests", [(1, "a.pdf"), (2, "sub/a.pdf")])
    responses = Extractor(spark, str(tmp_path / "out")).extract_named(
        str(inbox), requests
    )
    assert values(responses, "request_id", "total_pages") == [(1, 2), (2, 1)]
    assert sorted(os.listdir(tmp_path / "out")) == ["a_metadata.json", "a_page_1.npy"]
    assert (
        json.loads((tmp_path / "out" / "a_metadata.json").read_text())["total_pages"]
        == 1
    )


def test_file_exceeding_export_name_limit_is_extracted_once(spark, inbox, tmp_path):
    name = "x" * 250 + ".pdf"
    (inbox / name).write_bytes(pdf([random_image(6)]))
    extractor = Extractor(spark, str(tmp_path / "out"))
    for action in ("extracted", "skipped"):
        assert (
            index_by_key(extractor.resume_folder(str(inbox)), "path")[name]["action"]
            == action
        )


def test_large_folder_listing_is_streamed(tmp_path):
    def measure_peak_bytes(count_entries):
        tracemalloc.start()
        assert count_entries(folder.entries()) == 20_000
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak

    for i in range(20_000):
        (tmp_path / f"{i}.pdf").touch()
    folder = Folder(f"file:{tmp_path}")
    streaming_peak = measure_peak_bytes(
        lambda entries: sum(entry.is_file for entry in entries)
    )
    assert streaming_peak < measure_peak_bytes(lambda entries: len(list(entries))) / 10


def test_extracting_missing_folder_is_a_noop(spark, tmp_path):
    result = Extractor(spark, str(tmp_path / "out")).extract_folder(
        str(tmp_path / "nowhere")
    )
    assert all(report.isEmpty() for report in result)
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize("path", ["../a.pdf", "/a.pdf", "x/../../a.pdf", ""])
def test_folder_rejects_path_traversal(spark, inbox, path):
    folder = Folder.at(spark, str(inbox / "sub"))
    assert folder.read(path) is None
    with pytest.raises(ValueError):
        folder.write(path, b"")


def test_one_worker_reads_and_encodes_a_file(spark, tmp_path, monkeypatch):
    def record_plan_and_materialize(df, name):
        node_names.extend(node.nodeName() for node in plan_nodes(df))
        return materialize(df, name)

    node_names = []
    monkeypatch.setattr(extraction, "materialize", record_plan_and_materialize)
    (tmp_path / "a.pdf").write_bytes(pdf([random_image(1), random_image(2)]))
    result = Extractor(spark, str(tmp_path / "out")).extract_folder(str(tmp_path))
    assert values(result.pages, "page_file") == ["a_page_1.npy", "a_page_2.npy"]
    assert [
        name for name in node_names[: node_names.index("Exchange")] if "Arrow" in name
    ] == ["MapInArrow"]
