"""Mix sources to target weights on a curriculum schedule, using only built-in Spark expressions.

Training time runs from 0 to 1. Integrating a source's weight schedule gives its cumulative word
target over time. Its documents follow the same shuffled order in every epoch, and each is
positioned at the time when the cumulative target reaches its midpoint. Sorting by position
interleaves the sources as scheduled. No single task holds an entire source or the list of sources.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliovec.llm.corpus import word_count
from foliovec.scaling.joins import lookup_join
from foliovec.scaling.ordering import number_rows, add_prefix_sum
from foliovec.storage.workspace import materialize


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and `size` (word count) for `docs` (`doc_id`, `source`, `text`).

    Null text has size 0, and long text is never truncated.
    """
    return materialize(
        docs.select("doc_id", "source", word_count().alias("size")), "sizes"
    )


def compute_source_sizes(doc_sizes: DataFrame) -> DataFrame:
    """Sum document sizes into `source_size` for each `source`, including the null source."""
    return doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def allocate_budget(
    sources: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Add a `target` per source, allocating `budget_ratio` times the total size by `weight`.

    Each target is capped at `max_epochs` times its `source_size`. The excess is redistributed by
    weight until no target exceeds its cap. A null, zero or negative weight gets a target of 0.
    """
    sources = materialize(sources, "sources")
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = (weight > 0) & (cap <= weight * words_per_weight)
        total_size, capped_count, capped_budget, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = max(
            words_per_weight,
            (budget_ratio * total_size - capped_budget) / uncapped_weight,
        )
        prev_capped_count = capped_count


def assign_positions(
    doc_sizes: DataFrame, sources: DataFrame, seed: int = 0
) -> DataFrame:
    """Return each row of `doc_sizes` with `positions` and its source's `source_size` and `target`.

    `sources` has one row per source with a `target` and a `schedule`: relative weights at evenly
    spaced times from 0 to 1, linearly interpolated. A document gets one position each time it is
    sampled. Documents are never split, so each source ends within half a document of its target.
    `row_key` uniquely identifies each output row.

    A schedule that is null, has fewer than two points or has no positive weight is treated as
    uniform. Null or negative weights are treated as 0. Documents with no words, or whose source is
    not in `sources`, are never sampled. Duplicate rows and rows with null IDs count as separate
    documents. Other columns are ignored, and empty input returns an empty result.
    """
    source_key = _null_safe_source_key()
    keyed_docs = doc_sizes.select("doc_id", "size", source_key)
    sort_keys = [_shuffle_key(seed), "doc_id", "size"]
    doc_offsets = add_prefix_sum(
        keyed_docs, ["origin"], sort_keys, "size", "words_before"
    )
    doc_offsets = materialize(
        doc_offsets.withColumn("row_key", F.monotonically_increasing_id()), "queue"
    )
    schedules = sources.select(
        source_key,
        "source_size",
        "target",
        _schedule_or_default("schedule").alias("schedule"),
    )
    schedules = schedules.withColumn("areas", _cumulative_areas(F.col("schedule")))
    joined = lookup_join(
        doc_offsets, schedules, ["origin"], "left", spread_by=["row_key"]
    )

    midpoint = F.col("words_before") + F.col("size") / 2
    epoch_words = F.col("source_size")
    epoch_count = F.when(
        F.col("size") > 0, F.ceil((F.col("target") - midpoint) / epoch_words)
    )
    positions = F.transform(
        F.array_repeat(midpoint, F.coalesce(epoch_count, F.lit(0)).cast("int")),
        lambda offset, epoch: _inverse_cdf(
            (offset + epoch * epoch_words) / F.col("target")
        ),
    )
    output_columns = [
        "row_key",
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
    ]
    return joined.select(*output_columns, positions.alias("positions"))


def training_order(doc_positions: DataFrame) -> DataFrame:
    """Return one row per sample, range-sorted by `position` and numbered by `step`.

    Ties are broken by source, ID and epoch. Steps are consecutive and start at 0.
    """
    exploded_positions = F.posexplode("positions").alias("epoch", "position")
    samples = doc_positions.select(
        "row_key", "doc_id", "source", "size", exploded_positions
    )
    ordered = number_rows(samples, [], ["position", "source", "doc_id", "epoch"])
    return ordered.select(*samples.columns, (F.col("row_number") - 1).alias("step"))


def training_stream(
    docs: DataFrame, doc_positions: DataFrame, seed: int = 0
) -> DataFrame:
    """Return `docs` (`doc_id`, `source`, other columns) in the `training_order` of `doc_positions`.

    Adds a `step` column, replacing any existing one.

    Each range of steps covers one shuffle key interval per source and epoch. Rows are routed to
    their step ranges using the interval bounds, which avoids an extra shuffle to join them to their
    steps. The number of intervals depends on the number of sources and shuffle partitions.

    Pass the same `seed` as for `assign_positions`. A different seed gives the same result but
    replicates each row to most ranges. If rows share an ID and source, including nulls, an
    arbitrary one is used for all of them. The job fails if a step has no matching document, and
    the result is empty if there are no steps.
    """
    order = training_order(doc_positions).select(
        "doc_id", _null_safe_source_key(), "epoch", "step"
    )
    order = materialize(order, "order")
    range_count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = order.withColumn(
        "range", F.expr(f"step DIV {order.count() // range_count + 1}")
    )

    def to_bucket(shuffle_key: Column | str) -> Column:
        return F.shiftright(shuffle_key, 64 - range_count.bit_length())

    intervals = (
        order.groupBy("origin", "epoch", "range")
        .agg(
            F.min(_shuffle_key(seed)).alias("low"),
            F.max(_shuffle_key(seed)).alias("high"),
        )
        .withColumn("cell", F.explode(F.sequence(to_bucket("low"), to_bucket("high"))))
    )
    intervals = materialize(intervals, "stretches")
    keyed_docs = docs.select(
        "doc_id", _null_safe_source_key(), F.struct("*").alias("row")
    )
    keyed_docs = keyed_docs.withColumn("cell", to_bucket(_shuffle_key(seed)))
    doc_row = F.first("row", ignorenulls=True).over(
        Window.partitionBy("range", "doc_id", "origin")
    )
    missing_doc_error = F.raise_error(
        "A document that was placed in the mix is missing"
    )
    return (
        lookup_join(
            keyed_docs, intervals, ["origin", "cell"], "inner", spread_by=["doc_id"]
        )
        .filter(_shuffle_key(seed).between(F.col("low"), F.col("high")))
        .select("range", "doc_id", "origin", "row")
        .unionByName(order, allowMissingColumns=True)
        .repartitionByRange("range")
        .withColumn("row", doc_row)
        .filter("step IS NOT NULL")
        .withColumn("row", F.coalesce("row", missing_doc_error))
        .sortWithinPartitions("step")
        .select(F.col("row").withField("step", F.col("step")).alias("row"))
        .select("row.*")
    )


def restore_step_column(stream: DataFrame) -> DataFrame:
    """Recompute `step` for a `training_stream` result that was saved without it.

    `stream` must be read directly from the Parquet directory. Each step is the row's index in its
    file plus the row count of all preceding files, so only one count per file is shuffled. An
    existing `step` column is replaced. Any other input has no stored order and gets a null step.
    """
    try:
        metadata = stream.metadataColumn("_metadata")
        rows = stream.select(
            metadata["file_path"], metadata["row_index"], F.struct("*")
        )
    except AnalysisException:
        return stream.withColumn("step", F.lit(None).cast("long"))
    rows = rows.toDF("file", "index", "row")
    task_id = F.regexp_extract("file", r"/part-(\d+)[^/]*$", 1).try_cast("long")
    files = (
        rows.groupBy("file")
        .count()
        .withColumns({"task": task_id, "length": F.length("file")})
    )
    write_order = ["task", "length", "file"]
    file_offsets = add_prefix_sum(
        materialize(files, "files"), [], write_order, "count", "start"
    )
    file_offsets = materialize(file_offsets.select("file", "start"), "starts")
    row_with_step = (
        F.col("row").withField("step", F.col("start") + F.col("index")).alias("row")
    )
    return (
        lookup_join(rows, file_offsets, ["file"], "inner", ["index"])
        .select(row_with_step)
        .select("row.*")
    )


def _null_safe_source_key() -> Column:
    """Wrap `source` in a non-null struct so that null sources match in joins."""
    return F.struct("source").alias("origin")


def _shuffle_key(seed: int) -> Column:
    """Return the seeded sort key that shuffles documents within their source."""
    return F.xxhash64(F.lit(seed), "doc_id")


def _schedule_or_default(schedule_col: str) -> Column:
    weights = F.transform(
        schedule_col, lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    is_valid = (F.array_size(weights) > 1) & (F.array_max(weights) > 0)
    return F.when(is_valid, weights).otherwise(F.lit([1.0, 1.0]))


def _cumulative_areas(schedule: Column) -> Column:
    """Integrate the schedule up to each point, using the trapezoidal rule with unit spacing."""

    def integrate_to(weight: Column, index: Column) -> Column:
        total = F.aggregate(
            F.slice(schedule, 1, index + 1), F.lit(0.0), lambda acc, x: acc + x
        )
        return total - (schedule[0] + weight) / 2

    return F.transform(schedule, integrate_to)


def _inverse_cdf(fraction: Column) -> Column:
    """Invert the row's `areas` to find the time at which `fraction` of its target is reached."""
    areas = F.col("areas")
    schedule = F.col("schedule")
    target_area = fraction * F.element_at(areas, -1)
    segment = F.array_size(F.filter(areas, lambda area: area < target_area)) - 1
    remaining_area = target_area - areas[segment]
    start_weight = schedule[segment]
    end_weight = schedule[segment + 1]
    # Use the form of the quadratic formula that stays exact when the weight is constant.
    weight_at_target = F.sqrt(
        F.greatest(
            start_weight**2 + 2 * (end_weight - start_weight) * remaining_area,
            F.lit(0.0),
        )
    )
    return (segment + 2 * remaining_area / (start_weight + weight_at_target)) / (
        F.array_size(schedule) - 1
    )
