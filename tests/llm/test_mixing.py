from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from foliovec.llm import mixing, queries
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
    split_words,
)

SOURCE_DOCS_SCHEMA = "doc_id long, source string, text string"


def expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        allocations = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_mixed_to_targets(rows_by_source: dict[str | None, list[tuple]]):
    targets = expected_targets(
        {s: sum(row[0] for row in rows) for s, rows in rows_by_source.items()}
    )
    for source, rows in rows_by_source.items():
        sizes, source_sizes, actual_targets, sampled_sizes = map(
            np.array, zip(*rows, strict=True)
        )
        assert (source_sizes == sizes.sum()).all() and np.allclose(
            actual_targets, targets[source]
        )
        assert abs(sampled_sizes.sum() - targets[source]) <= sizes.max() / 2 + 1e-6
        assert (
            (sampled_sizes == 0)
            | (sampled_sizes == sizes)
            | (sampled_sizes == 2 * sizes)
        ).all()


def test_sample_documents_meet_source_targets(spark, sample_dir):
    docs_by_id = {d["doc_id"]: d for d in table(sample_dir, "documents")}
    rows_by_source = defaultdict(list)
    for row in queries.mix_sources(spark, sample_dir).collect():
        doc = docs_by_id.pop(row.doc_id)
        assert row.size == len(split_words(doc["text"]))
        rows_by_source[doc["source"]].append(
            (row.size, row.source_size, row.target, row.taken)
        )
    assert not docs_by_id
    assert_mixed_to_targets(rows_by_source)


def test_edge_case_rows_and_skewed_source_are_partition_invariant(spark, as_if_large):
    sources = ["hot"] * 6 + [None, "", "Z", "a", "é", "￿", "🙂"]
    rows = [
        (n, sources[n % len(sources)], random_text(n, 1 + n % 17)) for n in range(300)
    ]
    rows += [(n, "odd", text) for n, text in enumerate(EDGE_CASE_TEXTS, 300)]
    rows += [
        rows[0],
        (None, "a", "no id"),
        (400, "mute", None),
        (401, "hot", random_text(0, 3000)),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, SOURCE_DOCS_SCHEMA), "size", "target", "origin"
    )
    runs = [
        queries.build_curriculum(df).drop("row_key").collect()
        for df in (docs_df, docs_df.repartition(3))
    ]
    assert sorted(runs[0], key=repr) == sorted(runs[1], key=repr) and len(
        runs[0]
    ) == len(rows)
    rows_by_source = defaultdict(list)
    for _, source, size, source_size, target, positions in runs[0]:
        rows_by_source[source].append(
            (size, source_size, target, size * len(positions))
        )
    assert_mixed_to_targets(rows_by_source)


def test_training_order_follows_each_schedule_cdf(spark):
    schedules = {
        "rising": ([0.0, 2.0], lambda t: t**2),
        "late": ([0.0, -1.0, 3.0], lambda t: max(0, 2 * t - 1) ** 2),
        "fading": ([3.0, 1.0], lambda t: 1.5 * t - 0.5 * t**2),
        "flat": (None, lambda t: t),
    }
    source_col = F.lit(list(schedules))[(F.col("id") % 4).cast("int")].alias("source")
    doc_sizes_df = spark.range(2000).select(
        F.col("id").alias("doc_id"), source_col, F.lit(10).alias("size")
    )
    source_rows = [
        (name, 5000, 7500.0, schedule) for name, (schedule, _) in schedules.items()
    ]
    schema = "source string, source_size long, target double, schedule array<double>"
    positions_df = mixing.assign_positions(
        doc_sizes_df, spark.createDataFrame(source_rows, schema)
    )
    ordered_rows = mixing.training_order(positions_df).orderBy("step").collect()
    assert [row.step for row in ordered_rows] == list(range(3000))
    assert (np.diff([0, *(row.position for row in ordered_rows), 1]) >= 0).all()
    for name, (_, cdf) in schedules.items():
        for progress in (0.1, 0.5, 0.6, 0.9):
            cumulative_size = sum(
                row.size
                for row in ordered_rows
                if row.source == name and row.position <= progress
            )
            assert cumulative_size == pytest.approx(7500 * cdf(progress), abs=10)


def test_positions_match_sequential_reference(spark):
    source_configs = {
        "rising": ([0.0, 2.0], 1.7, np.sqrt),
        "flat": ([1.0, 1.0], 0.4, float),
    }
    rows = [(n, list(source_configs)[n % 2], 1 + n * n % 23) for n in range(80)] + [
        (80, "rising", 10**9)
    ]
    doc_sizes_df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    shuffled_docs = doc_sizes_df.orderBy(F.xxhash64(F.lit(0), "doc_id")).collect()
    source_rows = []
    expected = {}
    for name, (schedule, epochs, inverse_cdf) in source_configs.items():
        source_docs, offset = [row for row in shuffled_docs if row.source == name], 0
        source_size = sum(row.size for row in source_docs)
        source_rows.append((name, source_size, epochs * source_size, schedule))
        for row in source_docs * 2:
            quantile = (offset + row.size / 2) / (epochs * source_size)
            offset = offset + row.size
            expected.setdefault(row.doc_id, []).extend(
                [inverse_cdf(quantile)] if quantile < 1 else []
            )
    schema = "source string, source_size long, target double, schedule array<double>"
    actual = mixing.assign_positions(
        doc_sizes_df, spark.createDataFrame(source_rows, schema)
    ).collect()
    assert {row.doc_id: pytest.approx(row.positions) for row in actual} == expected


def test_budget_is_capped_at_max_epochs_and_skips_zero_or_null_weights(spark):
    rows = [("a", 10, 1.0), ("b", 90, 5.0), ("c", 50, 0.0), ("d", 50, None)]
    sources_df = spark.createDataFrame(
        rows, "source string, source_size long, weight double"
    )
    allocations_df = mixing.allocate_budget(sources_df, budget_ratio=3, max_epochs=2)
    assert dict(allocations_df.select("source", "target").collect()) == {
        "a": 20,
        "b": 180,
        "c": 0,
        "d": 0,
    }


def test_empty_table(spark):
    curriculum_df = queries.build_curriculum(
        spark.createDataFrame([], SOURCE_DOCS_SCHEMA)
    )
    assert mixing.training_order(curriculum_df).collect() == []
