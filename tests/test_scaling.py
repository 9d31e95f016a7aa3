"""Skew-safe operators match native Spark results and distribute hot keys across tasks."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliovec.scaling.components import connected_components
from foliovec.scaling.joins import (
    lookup_join,
    prefilter_by_keys,
    build_scan_filter,
    deduplicate_rows,
    anti_join,
)
from foliovec.scaling.ordering import (
    carry_forward,
    top_k_per_group,
    number_rows,
    add_prefix_sum,
)
from foliovec.scaling.sizes import repartition_scan
from foliovec.scaling.tiles import BlockJoin
from tests.helpers import assert_same_rows, make_df, physical_plan, values

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    key = "CASE id % 10 WHEN 0 THEN id % 70 WHEN 1 THEN NULL WHEN 2 THEN NULL ELSE -1 END AS key"
    return spark.range(2000).selectExpr("id", key)


def max_task_share(df):
    rows_per_task = Counter(
        values(df.withColumn("task", F.spark_partition_id()), "task")
    )
    return max(rows_per_task.values()) / rows_per_task.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join(spark, skewed, how):
    lookup = make_df(
        spark, "key bigint, name string", [(-1, "hot"), (10, "cold"), (None, "null")]
    )
    joined = lookup_join(skewed, lookup, ["key"], how, spread_by=["id"])
    assert_same_rows(joined, skewed.join(lookup, "key", how))
    assert max_task_share(joined) < 0.25


def test_number_rows(skewed):
    df = skewed.dropna()
    window = Window.partitionBy("key")
    window_columns = {
        "row_number": F.row_number().over(window.orderBy(F.desc("id"))),
        "group_size": F.count("*").over(window),
    }
    numbered = number_rows(df, ["key"], [F.desc("id")])
    assert_same_rows(numbered, df.withColumns(window_columns))
    assert (
        max_task_share(numbered) < 0.5 < max_task_share(df.withColumns(window_columns))
    )


@pytest.mark.parametrize("every", [1, 7, 997])
def test_carry_forward(skewed, every):
    value = F.when(F.col("id") % every == 0, F.col("id"))
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    filled = carry_forward(skewed, ["key"], ["id"], value, "last")
    assert_same_rows(
        filled, skewed.withColumn("last", F.last(value, True).over(window))
    )
    assert max_task_share(filled) < 0.5


def test_top_k_per_group_limits_each_group_before_shuffle(skewed):
    plan = physical_plan(top_k_per_group(skewed, ["key"], ["id"], 3))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


@pytest.mark.parametrize("on", [[], ["key"]])
def test_block_join_covers_each_pair_once_with_bounded_tiles(spark, skewed, on):
    def count_pairs(left, right):
        return pa.table({"pairs": [left.num_rows * right.num_rows]})

    spark.conf.set("spark.foliovec.tileBytes", "4000")
    df = skewed.dropna()
    join = BlockJoin(
        count_pairs, StructType.fromDDL("pairs bigint"), on, ["id"], ["id"]
    )
    pair_counts = values(join.run(df, df), "pairs")
    assert sum(pair_counts) == sum(
        count**2 for count in values(df.groupBy(*on).count(), "count")
    )
    assert max(pair_counts) < 300**2


def test_block_join_deduplicates_rows_within_tile(spark):
    def count_rows(left, right):
        return pa.table({"rows": [left.num_rows]})

    df = spark.range(3000).selectExpr("least(id, 9) AS id")
    join = BlockJoin(count_rows, StructType.fromDDL("rows bigint"), [], ["id"], ["id"])
    assert values(join.run(df, spark.range(1), has_copies=True), "rows") == [10]


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_connected_components(spark, shape):
    rng = random.Random(0)
    edges = {
        "chain": [(n, n + 1) for n in range(400) if n != 250],
        "star": [(0, n) for n in range(1, 400)] + [(500, 501)],
        "random": [tuple(rng.sample(range(400), 2)) for _ in range(220)],
    }[shape]
    expected = {str(node): {str(node)} for edge in edges for node in edge}
    for left, right in edges:
        merged = expected[str(left)] | expected[str(right)]
        expected.update(dict.fromkeys(merged, merged))

    edges_df = make_df(
        spark, "left string, right string", [tuple(map(str, edge)) for edge in edges]
    )
    actual = defaultdict(list)
    for node, component in connected_components(edges_df).collect():
        actual[component].append(node)
    assert sum(map(len, actual.values())) == len(expected)
    assert all(set(nodes) == expected[component] for component, nodes in actual.items())


def test_repartition_scan_shuffles_only_low_parallelism_scans(spark, tmp_path):
    for num_files, is_shuffled in (
        (1, True),
        (spark.sparkContext.defaultParallelism, False),
    ):
        folder = str(tmp_path / f"{is_shuffled} 100%")
        spark.range(0, 400_000, 1, num_files).selectExpr(
            "xxhash64(id) AS n"
        ).write.parquet(folder)
        assert (
            "Exchange" in physical_plan(repartition_scan(spark.read.parquet(folder)))
        ) == is_shuffled


def test_add_prefix_sum(skewed):
    df = skewed.dropna()
    window = Window.partitionBy("key").orderBy("id")
    summed = add_prefix_sum(df, ["key"], ["id"], "id", "before")
    assert_same_rows(
        summed, df.withColumn("before", F.sum("id").over(window) - F.col("id"))
    )
    assert max_task_share(summed) < 0.5


@pytest.mark.parametrize(
    ("keys", "broadcast_bytes"), [(5, "-1"), (700, "9999"), (700, "-1")]
)
def test_key_filters_with_in_list_broadcast_and_shuffle(
    spark, skewed, keys, broadcast_bytes
):
    spark.conf.set("spark.foliovec.broadcastBytes", broadcast_bytes)
    df = skewed.union(spark.range(2 * keys + 1).selectExpr("id", "id DIV 2"))
    assert_same_rows(deduplicate_rows(df, ["key"]), df.select("key").distinct())
    keys_df = spark.range(3, keys).toDF("key")
    filtered = prefilter_by_keys(df, keys_df, ["key"])
    assert_same_rows(filtered.join(keys_df, "key"), df.join(keys_df, "key"))
    assert_same_rows(
        anti_join(df, keys_df, ["key"]), df.join(keys_df, "key", "left_anti")
    )


@pytest.mark.parametrize("count", [0, 3, 3000])
def test_scan_filter_keeps_only_matching_rows_for_any_key_count(spark, count):
    keys_df = spark.range(100, 100 + count).selectExpr(
        "id", "nullif(id, 101) AS optional"
    )
    df = spark.range(9000).selectExpr("id", "-id AS optional")
    filtered = df.filter(build_scan_filter(keys_df, "id", "optional"))
    assert values(filtered, "id") == list(range(100, 100 + count))
