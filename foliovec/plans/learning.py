"""Jobs that fit models on vectors and save the models and their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec.learning import calibration, codebooks, linear, migration
from foliovec.operators import vectors
from foliovec.plans.setup import MAIN_COLLECTION, NEW_ENCODER, OLD_ENCODER
from foliovec.search.cosine import select_searchable_points
from foliovec.sources.tables import read_table
from foliovec.storage.workspace import new_folder, write_table


def quantize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize every finite vector to one byte per value and save the result."""
    quantized = vectors.quantize(read_table(spark, data_dir, "points"))
    return write_table(quantized, new_folder(spark, "quantized"))


def cluster_pages(spark: SparkSession, data_dir: str, clusters: int = 32) -> DataFrame:
    """Cluster the main collection's pages by similarity."""
    folder = new_folder(spark, "clusters")
    return codebooks.cluster_pages(
        _read_main_collection(spark, data_dir), folder, clusters
    ).drop("collection_name")


def train_vector_codebooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train codebooks that compress a page vector to 16 bytes, and encode the main collection."""
    folder = new_folder(spark, "codebooks")
    return codebooks.compress_pages(
        _read_main_collection(spark, data_dir), folder
    ).drop("collection_name")


def fit_projection(
    spark: SparkSession, data_dir: str, num_components: int = 32
) -> DataFrame:
    """Fit PCA on the main collection, save the model and projected vectors, and return the axes."""
    points = select_searchable_points(_read_main_collection(spark, data_dir))
    folder = new_folder(spark, "projection")
    projection, axes = linear.principal_components(points, num_components)
    projection.save(spark, f"{folder}/model")
    write_table(
        points.withColumn("vector", projection.apply("vector")), f"{folder}/vectors"
    )
    return axes


def compare_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-page embedding drift between the old and new encoders."""
    pages = read_table(spark, data_dir, "page_matrices")
    return migration.encoder_drift(pages, OLD_ENCODER, NEW_ENCODER)


def align_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the old encoder's embeddings into the new encoder's space; return the mapping weights."""
    pages = read_table(spark, data_dir, "page_matrices")
    folder = new_folder(spark, "alignment")
    return migration.align_encoders(pages, OLD_ENCODER, NEW_ENCODER, folder).entries(
        spark
    )


def calibrate_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a relevance probability model on the graded labels and score each labelled pair."""
    tables = ("relevance_labels", "page_matrices", "search_queries")
    examples = calibration.build_training_examples(
        *(read_table(spark, data_dir, name) for name in tables)
    )
    model = calibration.calibrate(examples)
    model.save(spark, new_folder(spark, "calibration"))
    return examples.withColumn("probability", model.probability())


def _read_main_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    points = read_table(spark, data_dir, "points")
    return points.filter(F.col("collection_name") == MAIN_COLLECTION)
