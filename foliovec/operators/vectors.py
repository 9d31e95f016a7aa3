"""Normalize, quantize, pool and profile the vectors of stored points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliovec.functions import vectors
from foliovec.scaling.joins import lookup_join
from foliovec.scaling.sizes import repartition_scan
from foliovec.schemas import COSINE, DOCUMENT_KEY, POINT_KEY, VECTOR_SIZE

_MAX_QUANTIZED_VALUE = 127


def normalize(points: DataFrame, collections: DataFrame) -> DataFrame:
    """Compute `norm` and `unit_vector` for each point in a cosine collection; null if not finite."""
    cosine_names = collections.filter(F.col("distance") == COSINE).select(
        "collection_name"
    )
    matched = lookup_join(
        repartition_scan(points),
        cosine_names,
        ["collection_name"],
        "left_semi",
        ["point_id"],
    )
    with_norm = matched.withColumn(
        "norm", F.when(vectors.is_finite("vector"), vectors.norm("vector"))
    )
    unit_vector = F.when(
        F.col("norm").isNotNull(), vectors.divide_by_norm("vector", F.col("norm"))
    )
    return with_norm.select(*POINT_KEY, "norm", unit_vector.alias("unit_vector"))


def quantize(points: DataFrame) -> DataFrame:
    """Quantize each finite vector to int8; `code * step_size` is within half a step of the value."""
    valid_points = repartition_scan(points).filter(
        vectors.is_finite("vector") & (F.array_size("vector") > 0)
    )
    with_step = valid_points.withColumn(
        "step_size", vectors.largest_magnitude("vector") / _MAX_QUANTIZED_VALUE
    )
    codes = vectors.bind(
        F.expr("if(step_size > 0, step_size, 1)"),
        lambda step: F.transform("vector", lambda x: F.rint(x / step)),
    )
    return with_step.select(
        *POINT_KEY, "step_size", codes.cast("array<tinyint>").alias("codes")
    )


def pool_documents(points: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Return one `vector` per document: the L2-normalized mean of its page vectors.

    Pages are pre-aggregated map-side, so even the largest document shuffles only one row per task.
    """
    document_points = repartition_scan(points).filter("document_id IS NOT NULL")
    valid_points = document_points.filter(vectors.is_vector("vector", size))
    sums = valid_points.groupBy(DOCUMENT_KEY).agg(
        F.count("*").alias("point_count"),
        vectors.sum_vectors("vector", size).alias("vector"),
    )
    return sums.withColumn("vector", vectors.l2_normalize("vector"))


def profile_dimensions(points: DataFrame, collections: DataFrame) -> DataFrame:
    """Compute the min, max, mean and standard deviation of every dimension in each collection.

    Only valid vectors that match the collection's `vector_size` are included.
    """
    vector_sizes = collections.select("collection_name", "vector_size")
    joined = lookup_join(
        repartition_scan(points),
        vector_sizes,
        ["collection_name"],
        "inner",
        ["point_id"],
    )
    exploded = joined.filter(
        vectors.is_vector("vector", F.col("vector_size"))
    ).selectExpr(
        "collection_name",
        "posexplode(CAST(vector AS array<double>)) AS (dimension_index, value)",
    )
    return exploded.groupBy("collection_name", "dimension_index").agg(
        F.count("*").alias("point_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.stddev_pop("value").alias("std_value"),
    )
