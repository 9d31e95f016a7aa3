"""Migrate between encoders: measure embedding drift and map old vectors to the new space."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliovec.functions.matrices import is_matrix, mean_pool
from foliovec.functions.vectors import bind, cosine, is_nonzero
from foliovec.learning.linear import LinearMap, ridge_map
from foliovec.scaling.sizes import repartition_scan
from foliovec.schemas import PAGE_KEY, VECTOR_SIZE
from foliovec.storage.workspace import materialize, temporary_tables, write_table

_PAGE_KEY = ["document_id", "filename", "page_number"]


def encoder_drift(
    pages: DataFrame, old_encoder: str, new_encoder: str, size: int = VECTOR_SIZE
) -> DataFrame:
    """Return the cosine `similarity` of mean-pooled vectors for pages embedded by both encoders."""
    pairs = _pair_latest_runs(
        _mean_pool_pages(pages, old_encoder, new_encoder, size),
        old_encoder,
        new_encoder,
    )
    similarity = cosine("old_vector", "new_vector").alias("similarity")
    return pairs.select(*_PAGE_KEY, "old_run_id", "new_run_id", similarity)


def align_encoders(
    pages: DataFrame,
    old_encoder: str,
    new_encoder: str,
    output_dir: str,
    penalty: float = 0.1,
    size: int = VECTOR_SIZE,
) -> LinearMap:
    """Fit a ridge regression from the old encoder's page vectors to the new encoder's.

    Writes the model to `output_dir/model` and each old page's mapped vector to `output_dir/vectors`.
    """
    with temporary_tables(pages.sparkSession):
        pooled = materialize(
            _mean_pool_pages(pages, old_encoder, new_encoder, size), "means"
        )
        mapping = ridge_map(
            _pair_latest_runs(pooled, old_encoder, new_encoder),
            "old_vector",
            "new_vector",
            penalty,
            size,
        )
        mapping.save(pages.sparkSession, f"{output_dir}/model")
        old_pages = pooled.filter(
            (F.col("encoder") == old_encoder) & F.col("vector").isNotNull()
        )
        mapped = old_pages.dropDuplicates(PAGE_KEY).withColumn(
            "vector", mapping.apply("vector")
        )
        write_table(mapped.drop("encoder"), f"{output_dir}/vectors")
    return mapping


def _mean_pool_pages(
    pages: DataFrame, old_encoder: str, new_encoder: str, size: int
) -> DataFrame:
    """Mean-pool each valid page's token embeddings into `vector`; a zero vector becomes null."""
    valid_pages = repartition_scan(pages).filter(
        F.col("encoder").isin(old_encoder, new_encoder) & is_matrix("embeddings", size)
    )
    vector = bind(mean_pool("embeddings"), lambda mean: F.when(is_nonzero(mean), mean))
    return valid_pages.select(*_PAGE_KEY, "run_id", "encoder", vector.alias("vector"))


def _pair_latest_runs(
    pooled: DataFrame, old_encoder: str, new_encoder: str
) -> DataFrame:
    """Pair each page's latest non-null vectors from the two encoders in a single aggregation."""
    aggregations = []
    for prefix, encoder in (("old", old_encoder), ("new", new_encoder)):
        run_id = F.when(
            (F.col("encoder") == encoder) & F.col("vector").isNotNull(), F.col("run_id")
        )
        aggregations.append(F.max(run_id).alias(f"{prefix}_run_id"))
        aggregations.append(F.max_by("vector", run_id).alias(f"{prefix}_vector"))
    return (
        pooled.groupBy(_PAGE_KEY)
        .agg(*aggregations)
        .dropna(subset=["old_run_id", "new_run_id"])
    )
