"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. All but the last return exactly
the columns of `docs`, whatever their names. Every stage treats null text as empty, never truncates
text, and returns an empty result for empty input. The first and last stages process each row
independently. The others treat rows with the same id and text as one document, and sort null ids
first.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec.llm import exact_dedup, mixing, quality, queries, simhash
from foliovec.llm.corpus import read_corpus, text_or_empty
from foliovec.scaling.joins import deduplicate_rows, anti_join
from foliovec.scaling.sizes import repartition_scan
from foliovec.session import prepare_session
from foliovec.storage.workspace import (
    materialize,
    new_folder,
    temporary_tables,
    write_table,
)


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in `data_dir`."""
    score = quality.quality_score(queries.quality_model(spark, data_dir))
    return repartition_scan(docs).filter(score >= queries.QUALITY_THRESHOLD)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    prepare_session(spark)
    groups = exact_dedup.exact_duplicates(_with_document_key(docs))
    return _exclude_documents(docs, groups.filter("doc_id != keep_id"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the smallest id in each connected component."""
    prepare_session(spark)
    groups = simhash.near_duplicates(
        _with_document_key(repartition_scan(docs)), shingle_words=4, max_distance=4
    )
    return _exclude_documents(docs, groups.filter("doc_id != component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return documents in training order, with one row for each time a document is sampled."""
    unique_docs = _deduplicate_documents(docs).select("doc_id", "row.source", "row")
    curriculum = queries.build_curriculum(
        unique_docs.select("doc_id", "source", "row.text")
    )
    return mixing.training_stream(unique_docs, curriculum).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the token ids, token count, round-trip digests and `step` for each row.

    Sort by `step` to get the training order. It is the row's position in the Parquet folder that
    `docs` was read from, or null for any other source.
    """
    prepare_session(spark)
    docs_with_step = repartition_scan(mixing.restore_step_column(docs), like=docs)
    keyed_docs = docs_with_step.select(
        F.struct("doc_id", "step").alias("doc_id"), "text"
    )
    key_columns = {"doc_id": F.col("doc_id.doc_id"), "step": F.col("doc_id.step")}
    return queries.with_token_columns(keyed_docs).withColumns(key_columns)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` in order on the documents in `sf_dir`, writing each result to Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    output_dir = new_folder(spark, "corpus")
    for name, stage in STAGES:
        with temporary_tables(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def _document_key() -> Column:
    """Build a non-null composite key of id and text hash that preserves the id sort order."""
    return F.struct(
        F.col("doc_id").alias("id"), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def _with_document_key(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", _document_key())


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per document, with its key in `doc_id` and the full record in `row`."""
    keyed_docs = docs.select(
        F.col("doc_id").alias("id"), _document_key(), F.struct("*")
    )
    return deduplicate_rows(
        keyed_docs.toDF("id", "doc_id", "row"), ["id"], also=["doc_id"]
    )


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_keys = materialize(excluded_docs.select("doc_id"), "dropped")
    return anti_join(_deduplicate_documents(docs), excluded_keys, ["doc_id"]).select(
        "row.*"
    )
