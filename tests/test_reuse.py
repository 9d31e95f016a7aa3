"""Deduplication and caching: each file is read once, and each distinct page is encoded once."""

import uuid
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from foliovec.media.encoders import PatchEncoder
from foliovec.media.rasters import UnreadableMediaError
from foliovec.media.toolkit import Toolkit
from foliovec.operators import ingest, reading, scans
from foliovec.operators.extraction import Extractor
from foliovec.plans import pages as jobs
from foliovec.sources.tables import read_table
from foliovec.storage import workspace
from foliovec.storage.collections import CollectionStore
from foliovec.storage.files import Folder
from foliovec.storage.spool import Spool
from foliovec.storage.tables import AppendTable
from tests.brute_force import pages_of, stored_vector, encode_page
from tests.files import bmp, pdf, random_image, png
from tests.helpers import (
    assert_same_rows,
    at,
    append_table_file,
    make_df,
    load,
    plan_nodes,
    values,
)


@dataclass(frozen=True)
class CountingEncoder(PatchEncoder):
    """Encoder that writes a marker file to `log` per encoded page and rejects all-black pages."""

    log: Path | None = None

    def encode(self, inputs):
        if not all(page.any() for page in inputs):
            raise UnreadableMediaError("too dark")
        self.log.mkdir(exist_ok=True)
        for _ in inputs:
            (self.log / uuid.uuid4().hex).touch()
        return super().encode(inputs)

    def count(self):
        return len(list(self.log.glob("*")))


def sent(upload_id, content, document_id="doc"):
    route, filename = (
        ("pdf", "a.pdf") if content.startswith(b"%PDF") else ("image", "a.png")
    )
    return upload_id, at(upload_id), "main", route, filename, None, document_id, content


def test_spool_deduplicates_values_and_is_idempotent(spark, tmp_path):
    spool = Spool(Folder.at(spark, str(tmp_path)))
    payloads = [b"abc", None, b"", b"abc", b"de"]
    locators = spool.put(pa.array(payloads)).to_pylist()
    assert list(map(spool.get, locators)) == payloads
    assert spool.put(pa.array(payloads)).to_pylist() == locators
    assert [pack_file.read_bytes() for pack_file in tmp_path.iterdir()] == [b"abcde"]


@pytest.mark.parametrize("is_large", [False, True])
def test_files_are_scanned_once_and_never_shuffled(
    spark, store, tmp_path, monkeypatch, is_large
):
    def spy_write(df, *args):
        nodes.extend(
            (node.nodeName(), node.schema().toDDL()) for node in plan_nodes(df)
        )
        original_write(df, *args)

    monkeypatch.setattr(reading, "leaves_cores_idle", lambda scan: not is_large)
    nodes = []
    original_write = workspace.write_parquet
    spool_dir = tmp_path / "spool"
    monkeypatch.setattr(workspace, "write_parquet", spy_write)
    monkeypatch.setattr(
        Spool, "temporary", lambda _: Spool(Folder.at(spark, str(spool_dir)))
    )
    small_uploads = [sent(n, pdf([random_image(n)] * 2)) for n in range(40)]
    large_upload = sent(99, pdf([random_image(n) for n in range(65)]))
    append_table_file(tmp_path, "uploads", [*small_uploads, large_upload])
    append_table_file(tmp_path, "uploads", [small_uploads[7]] * 5)
    encoded = ingest.encode_uploads(
        read_table(spark, str(tmp_path), "uploads"), store.settings()
    )

    expected = [(n, page) for n in range(40) for page in (1, 2)] + [
        (99, n + 1) for n in range(65)
    ]
    assert values(encoded, "upload_id", "page_number") == expected
    content_nodes = [
        name.split()[0] for name, schema in nodes if "content BINARY" in schema
    ]
    assert content_nodes.count("Scan") == 1 and "Exchange" not in content_nodes
    if is_large:
        spooled_bytes = sum(
            pack_file.stat().st_size for pack_file in spool_dir.iterdir()
        )
        assert spooled_bytes == len(large_upload[-1]) + 2 * len(small_uploads[7][-1])


def test_results_are_reused_across_formats_and_runs_but_not_across_encoders(
    spark, tmp_path
):
    def run(encoder):
        toolkit = Toolkit(encoder=encoder)
        cache = str(tmp_path / "cache")
        reused = jobs.reuse_page_embeddings(
            spark, str(tmp_path), toolkit, cache
        ).filter("reused")
        return (
            values(reused, "upload_id", "page_number", "source_upload_id"),
            encoder.count(),
        )

    page = random_image(1, 4, 6)
    grey = random_image(2, channels=1)
    files = [
        pdf([page, grey, page]),
        bmp(page),
        png(grey.repeat(3, 2)),
        png(page.reshape(6, 4, 3)),
    ]
    files.append(pdf([random_image(3), random_image(4)], damaged_page=2))
    append_table_file(
        tmp_path, "uploads", [sent(n, content) for n, content in enumerate(files)]
    )
    encoder = CountingEncoder(log=tmp_path / "log")
    reused = [(0, 3, 0), (1, 1, 0), (2, 1, 0)]
    assert run(encoder) == run(encoder) == (reused, 3)
    assert run(CountingEncoder(side=8, log=tmp_path / "other")) == (reused, 3)


def test_replacing_document_encodes_only_changed_page(spark, store, tmp_path):
    toolkit = Toolkit(encoder=CountingEncoder(log=tmp_path / "log"))
    images = [random_image(n) for n in range(70)]
    black = np.zeros((2, 2, 3), np.uint8)
    uploads = make_df(
        spark, "uploads", [sent(1, pdf(images)), sent(2, pdf([images[0], black]), "b")]
    )
    ingest.ingest(store, uploads, toolkit, ingest.page_cache(store))
    assert toolkit.encoder.count() == store.points().count() == 70
    assert values(ingest.get_responses_table(store).read(), "cause") == [
        "too dark",
        None,
    ]

    images[66] = random_image(100)
    reopened = CollectionStore(spark, store.root)
    ingest.replace_documents(
        reopened, make_df(spark, "uploads", [sent(3, pdf(images))]), toolkit
    )
    assert toolkit.encoder.count() == 71
    pages = enumerate(map(stored_vector, images), 1)
    expected = [
        {"source_id": 3, "page_number": n, "vector": vector} for n, vector in pages
    ]
    assert_same_rows(store.points(), expected)


def test_equal_rasters_of_different_modes_are_encoded_once(spark, tmp_path):
    rasters = [
        (1, 1, 1, "L", 1, 1, b"\7"),
        (2, 1, 2, "RGB", 1, 1, b"\7\7\7"),
        (3, 1, 3, "L", 2, 2),
    ]
    append_table_file(tmp_path, "page_rasters", rasters)
    toolkit = Toolkit(encoder=CountingEncoder(log=tmp_path / "log"))
    assert values(jobs.embed_pages(spark, str(tmp_path), toolkit), "raster_id") == [
        1,
        2,
    ]
    assert toolkit.encoder.count() == 1


def test_interrupted_ingest_resumes_from_cached_batches(spark, tmp_path, monkeypatch):
    def failing_append(table, df):
        if toolkit.encoder.count():
            raise OSError("the job was stopped")
        return original_append(table, df)

    session = spark.newSession()
    original_append = AppendTable.append
    session.conf.set("spark.foliovec.unsavedPages", 4)
    store = CollectionStore(session, str(tmp_path))
    total = 8 * spark.sparkContext.defaultParallelism
    toolkit = Toolkit(encoder=CountingEncoder(log=tmp_path / "log"))
    uploads = make_df(
        session, "uploads", [sent(n, png(random_image(n))) for n in range(total)]
    )
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(AppendTable, "append", failing_append)
        ingest.ingest(store, uploads, toolkit, ingest.page_cache(store))
    assert 0 < toolkit.encoder.count() < total and store.points().isEmpty()
    ingest.ingest(store, uploads, toolkit, ingest.page_cache(store))
    assert toolkit.encoder.count() == store.points().count() == total


@pytest.mark.parametrize("is_large", [False, True])
def test_extraction_encodes_only_new_pages(spark, tmp_path, monkeypatch, is_large):
    def extract(output, *args):
        result = Extractor(spark, str(tmp_path / output), None, *args).extract_folder(
            str(input_dir)
        )
        files = {file.name: file.read_bytes() for file in (tmp_path / output).iterdir()}
        return files, values(result.unreadable, "path")

    monkeypatch.setattr(reading, "leaves_cores_idle", lambda scan: not is_large)
    input_dir = tmp_path / "inbox"
    images = [random_image(n) for n in range(70)]
    input_dir.mkdir()
    (input_dir / "first.pdf").write_bytes(pdf(images))
    (input_dir / "torn.pdf").write_bytes(
        pdf([random_image(80), random_image(81)], damaged_page=2)
    )
    toolkit = Toolkit(encoder=CountingEncoder(log=tmp_path / "log"))
    cache = str(tmp_path / "cache")
    extract("before", toolkit, cache)
    assert toolkit.encoder.count() == 70
    (input_dir / "second.pdf").write_bytes(
        pdf([images[3], random_image(100), images[3]])
    )
    assert extract("after", toolkit, cache) == extract("plain")
    assert toolkit.encoder.count() == 71


def test_scans_and_uploads_share_page_cache(spark, store, tmp_path):
    encoder = CountingEncoder(log=tmp_path / "log")
    page = random_image(1)
    uploads = make_df(spark, "uploads", [sent(1, png(page))])
    cache = ingest.page_cache(store)
    ingest.ingest(store, uploads, Toolkit(encoder=encoder), cache)
    cached = "RGB", page.shape[1], page.shape[0], page.tobytes()
    rasters = make_df(
        spark, "page_rasters", [(1, 1, 1, *cached), (2, 1, 2, *cached), (3, 2, 1, "L")]
    )
    added = scans.ingest_scans(store, "main", rasters, encoder, cache).added()
    assert_same_rows(
        added, [{"source_id": n, "vector": stored_vector(page)} for n in (1, 2)]
    )
    assert encoder.count() == 1 and values(
        scans.refused_scans(store).read(), "scan_id"
    ) == [2]


@pytest.mark.usefixtures("as_if_large")
def test_cached_embeddings_are_rewritten_only_once(spark, tmp_path, monkeypatch):
    def spy_write(df, *args):
        written_columns.append(df.columns)
        original_write(df, *args)

    shape = {"color_mode": "RGB", "width": 7, "height": 9}
    rasters = [
        shape | {"raster_id": n, "pixels": random_image(n % 5).tobytes()}
        for n in range(30)
    ]
    append_table_file(tmp_path, "page_rasters", rasters)
    written_columns = []
    original_write = workspace.write_parquet
    monkeypatch.setattr(workspace, "write_parquet", spy_write)
    expected = [
        {"raster_id": n, "embeddings": encode_page(random_image(n % 5))}
        for n in range(30)
    ]
    assert_same_rows(jobs.embed_pages(spark, str(tmp_path)), expected)
    assert sum("embeddings" in columns for columns in written_columns) == 1
