"""Publishing points to an external vector store."""

import time

import pytest

from foliovec.sinks.vector_store import (
    FolderStore,
    connect_with_retries,
    publish_points,
)
from foliovec.storage.files import Folder
from tests.helpers import assert_same_rows, make_df


def test_publish_respects_batch_size_and_is_idempotent(spark, tmp_path):
    rows = [("a" if n < 7 else "b", str(n % 7), [float(n)], None) for n in range(9)]
    points = make_df(spark, "points", rows).coalesce(1)
    target = FolderStore(Folder.at(spark, str(tmp_path)))
    for _ in range(2):
        report = publish_points(points, target.connect, batch_size=3)
        assert sorted(report.collect()) == [("a", 7, 3), ("b", 2, 1)]
    assert_same_rows(target.points(spark), points)


@pytest.mark.parametrize("failures", [0, 2, 3])
def test_connect_makes_up_to_three_attempts_five_seconds_apart(monkeypatch, failures):
    def connect():
        if next(should_fail):
            raise ConnectionError
        return "client"

    should_fail = iter([True] * failures + [False])
    delays = []
    monkeypatch.setattr(time, "sleep", delays.append)
    if failures < 3:
        assert connect_with_retries(connect) == "client"
    else:
        with pytest.raises(ConnectionError):
            connect_with_retries(connect)
    assert delays == [5] * min(failures, 2)
