from collections import Counter, defaultdict
from math import inf, nan
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from foliovec.llm import queries
from foliovec.llm.sharding import assign_shards, write_shards
from tests.llm.texts import table, with_conflicting_columns


def group_by_shard(rows, num_shards: int) -> dict[int, list]:
    """Group rows by shard, asserting that slots are contiguous and shard sizes are balanced."""
    grouped = defaultdict(list)
    for row in rows:
        grouped[row.shard].append(row)
    sizes = [max(row.size or 0, 0) for row in rows]
    assert sorted(grouped) == list(range(num_shards))
    for shard_rows in grouped.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        shard_size = sum(max(row.size or 0, 0) for row in shard_rows)
        assert abs(shard_size - sum(sizes) / num_shards) <= max(sizes)
    return grouped


def test_sample_documents_split_into_forty_balanced_shards(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"].encode() for doc in table(sample_dir, "documents")
    }
    rows = queries.shard_documents(spark, sample_dir).collect()
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == sorted(
        (doc_id, len(text) + 16, crc32(text)) for doc_id, text in texts.items()
    )
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
    group_by_shard(rows, 40)
    assert (
        len({(texts[row.doc_id], row.shard) for row in rows}) - len(set(texts.values()))
        < 10
    )


def reference_shards(rows, first_shard, num_shards):
    """Assign a shard to each (id, size, *coordinates in [0, 1]) row by sorting at every node."""
    if num_shards == 1 or not rows:
        return dict.fromkeys((row[0] for row in rows), first_shard)
    axis = 2 + np.ptp([row[2:] for row in rows], axis=0).argmax()
    rows, half = sorted(rows, key=lambda row: row[axis]), num_shards // 2
    cumulative_sizes = np.cumsum([row[1] for row in rows])
    target_size = cumulative_sizes[-1] * half // num_shards
    split_index = np.searchsorted(cumulative_sizes, target_size)
    split_index += (
        2 * (cumulative_sizes[split_index] - target_size) <= rows[split_index][1]
    )
    lower = rows[:split_index]
    upper = rows[split_index:]
    return reference_shards(lower, first_shard, half) | reference_shards(
        upper, first_shard + half, num_shards - half
    )


def test_shards_match_reference_tree_with_oversized_document(spark):
    rng = np.random.default_rng(0)
    points = np.round(rng.random((200, 2)), 4)
    points[:2] = [[0, 0], [1, 1]]
    rows = [
        (n, int(rng.integers(1, 50)), *point) for n, point in enumerate(points.tolist())
    ]
    rows.append((200, 2500, 0.71234, 0.31234))
    df = spark.createDataFrame(rows, "doc_id long, size int, x double, y double")
    assignment = assign_shards(df, ["x", "y"], shards=7).select("doc_id", "shard")
    assert dict(assignment.collect()) == reference_shards(rows, 0, 7)


def test_target_bytes_produces_writable_axis_aligned_shards(spark, tmp_path):
    columns = "id AS doc_id", "5 AS size", "id % 20 AS x", "id DIV 20 AS y"
    grid = spark.range(400).selectExpr(*columns)
    assignment = assign_shards(grid, ["x", grid["y"] * 1000], target_bytes=500)
    for shard_rows in group_by_shard(assignment.collect(), 4).values():
        assert len({(row.x // 10, row.y // 10) for row in shard_rows}) == 1
    write_shards(grid, assignment, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).select(assignment.columns)
    assert sorted(written.collect()) == sorted(assignment.collect())


@pytest.mark.parametrize("key", [["doc_id"], ["doc_id", "size"]])
def test_rows_with_null_and_duplicate_ids_are_each_written_once(spark, tmp_path, key):
    rows = [(n, 1 + n % 7, "x" * (n % 7)) for n in range(60)] + [(3, 4, "xxx")] * 30
    rows += [(5, 9, "other"), (None, 2, "a"), (None, 2, "a"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, size int, text string")
    assignment = assign_shards(docs.drop("text"), ["size"], shards=2)
    docs = with_conflicting_columns(
        docs, "key", "row", "copy", "serial", "may_repeat", "shard", "slot"
    )
    write_shards(docs, assignment, str(tmp_path / "shards"), key)

    written = spark.read.parquet(str(tmp_path / "shards"))
    columns = [*key, "shard", "slot"]
    assert Counter(written.select("doc_id", "size", "text").collect()) == Counter(rows)
    assert Counter(written.select(columns).collect()) == Counter(
        assignment.select(columns).collect()
    )
    for shard_dir in tmp_path.glob("shards/shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))

    write_shards(docs.limit(0), assignment, str(tmp_path / "none"), key)
    assert not list(tmp_path.glob("none/shard=*"))


def test_small_groups_are_not_split_across_shards(spark):
    df = spark.range(12_345).selectExpr("id AS doc_id", "7 AS size", "id DIV 5 AS copy")
    assignment = assign_shards(df, ["copy"], shards=7, group="copy").collect()
    assert len({(row.copy, row.shard) for row in assignment}) == 12_345 / 5
    counts = Counter(row.shard for row in assignment).values()
    assert len(counts) == 7 and max(counts) - min(counts) <= 10


def test_skewed_group_is_split_and_edge_case_rows_are_preserved(spark, as_if_large):
    rows = [(n, 10, 1.0, "hot", "same") for n in range(200)]
    rows += [
        (n, 1 + n % 19, float(n), f"s{n % 3}", f"g{n % 50}") for n in range(200, 400)
    ]
    rows += [(400 + n, 10, x, None, None) for n, x in enumerate([None, nan, inf, -inf])]
    rows += [rows[300], (None, 3, 0.0, "s0", None)]
    rows += [(500, None, 2.0, "", ""), (501, -4, 2.0, "", "")]
    schema = "doc_id long, size int, x double, source string, copy string"
    df = spark.createDataFrame(rows, schema)
    df = with_conflicting_columns(df, "shard", "slot", "row", "keys", "axis_0")
    assignment = assign_shards(df, ["x", "source"], shards=5, group="copy").collect()
    assert sorted(repr(row[:5]) for row in assignment) == sorted(map(repr, rows))
    group_by_shard(assignment, 5)
    group_shard_pairs = {(row.copy, row.shard) for row in assignment if row.copy}
    assert len(group_shard_pairs) - len({group for group, _ in group_shard_pairs}) <= 4


def test_empty_and_single_row_tables(spark):
    df = spark.range(1).selectExpr("id AS doc_id", "9 AS size", "double(NULL) AS x")
    assert assign_shards(df.limit(0), ["x"], shards=2).collect() == []
    assert assign_shards(df, ["x"], target_bytes=100).collect() == [(0, 9, None, 0, 0)]
    with pytest.raises(ValueError, match="either"):
        assign_shards(df, ["x"])
