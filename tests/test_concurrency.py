"""Test that concurrent writes commit in order."""

import time

import pytest

from foliovec.scaling.concurrency import run_with_ordered_commits
from foliovec.storage.tables import AppendTable


@pytest.mark.parametrize("fails", [False, True])
def test_write_commits_only_after_all_earlier_tasks_succeed(spark, tmp_path, fails):
    def wait_for_staged_write():
        deadline = time.monotonic() + 60
        while not list(tmp_path.glob("batch=*/_SUCCESS")):
            assert time.monotonic() < deadline
            time.sleep(0.05)
        assert table.read().isEmpty()
        if fails:
            raise OSError("the disk is full")
        return "done"

    table = AppendTable(spark, str(tmp_path), "id bigint")
    tasks = (
        wait_for_staged_write,
        lambda: None,
        lambda: table.append(spark.range(3)).count(),
    )
    if fails:
        with pytest.raises(OSError, match="full"):
            run_with_ordered_commits(spark, *tasks)
    else:
        assert run_with_ordered_commits(spark, *tasks) == ["done", None, 3]
    assert table.read().count() == (0 if fails else 3)
