"""Test that jobs produce the same results when workers crash mid-task."""

import itertools
import os
from dataclasses import dataclass

from pyspark import TaskContext

from foliovec.media.pdf import render_pdf
from foliovec.media.toolkit import Toolkit
from foliovec.operators.extraction import Extractor, filter_top_level_pdfs
from foliovec.plans.ingest import ingest_mixed_uploads
from foliovec.sinks.vector_store import FolderStore, publish_points
from foliovec.sources.tables import read_table
from foliovec.storage.files import Folder
from tests.helpers import assert_same_rows, values


def crash_on_first_attempt(crash_marker):
    context = TaskContext.get()
    if context.attemptNumber() == 0:
        crash_marker.mkdir(exist_ok=True)
        os._exit(1)


def crashing_toolkit(crash_marker):
    def render(content, dpi):
        crash_on_first_attempt(crash_marker)
        return render_pdf(content, dpi)

    return Toolkit(renderer=render)


@dataclass
class CrashingClient:
    store: FolderStore
    graveyard: object

    def __post_init__(self):
        self.calls = itertools.count(1)

    def upsert(self, collection_name, points):
        self.store.upsert(collection_name, points)
        if next(self.calls) == 3:
            crash_on_first_attempt(self.graveyard)


def test_ingest_recovers_from_worker_crash(spark, awkward_dir, tmp_path):
    result = ingest_mixed_uploads(
        spark, awkward_dir, crashing_toolkit(tmp_path / "died")
    )
    assert (tmp_path / "died").exists()
    assert_same_rows(result, ingest_mixed_uploads(spark, awkward_dir))


def test_extraction_recovers_from_worker_crash(spark, awkward_dir, tmp_path):
    def run_extraction(toolkit, dir_name):
        Extractor(spark, str(tmp_path / dir_name), tools=toolkit).extract(pdfs)
        return {
            path.name: path.read_bytes() for path in (tmp_path / dir_name).iterdir()
        }

    pdfs = filter_top_level_pdfs(read_table(spark, awkward_dir, "folder_files"))
    assert run_extraction(
        crashing_toolkit(tmp_path / "died"), "rough"
    ) == run_extraction(Toolkit(), "calm")
    assert (tmp_path / "died").exists()


def test_publishing_recovers_from_worker_crash(spark, awkward_dir, tmp_path):
    points = read_table(spark, awkward_dir, "points")
    target = FolderStore(Folder.at(spark, str(tmp_path / "store")))
    crash_marker = tmp_path / "died"
    report = publish_points(
        points, lambda: CrashingClient(target, crash_marker), batch_size=20
    )
    assert crash_marker.exists()
    assert sum(values(report, "points_sent")) == points.count()
    assert_same_rows(target.points(spark), points)
