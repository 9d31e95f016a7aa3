"""Jobs that run each corpus operator with production settings on a directory of corpus tables."""

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec.llm import (
    collocations,
    embedding_dedup,
    hard_negatives,
    line_dedup,
    mixing,
    quality,
    sharding,
    simhash,
    url_filter,
)
from foliovec.llm.bpe import BpeCodec
from foliovec.llm.byte_cnn import ByteConvNet
from foliovec.llm.corpus import read_corpus, normalize_whitespace, text_bytes
from foliovec.llm.exact_dedup import ExactDeduplicator
from foliovec.llm.substring_dedup import remove_repeats
from foliovec.llm.url_filter import ALLOW, BLOCK, Rule
from foliovec.scaling.joins import lookup_join
from foliovec.scaling.ordering import number_rows
from foliovec.scaling.sizes import repartition_scan
from foliovec.sources.tables import table_path
from foliovec.storage.workspace import new_folder
from foliovec.streaming.batches import session_for_backlog

URL_RULES = (
    Rule("net", "/", BLOCK),
    Rule("example.net", "/en/", ALLOW),
    Rule("example.com", "/de/", BLOCK),
    Rule("org", "/fr/", ALLOW),
)
# (weight, schedule) pairs assigned to sources round-robin: decreasing, increasing, peaking midway.
SOURCE_PLANS = ((3, [1.5, 0.5]), (1, [0.5, 1.5]), (2, [0.5, 1.5, 0.5]))
QUALITY_THRESHOLD = 0.5
TOKENIZER_FILE = "byte_bpe_50k.json"


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to its host's path templates.

    A page is bad if its URL path ends in the id of a document labelled low-quality or toxic.
    """
    pages = read_corpus(spark, data_dir, "pages")
    labels = read_corpus(spark, data_dir, "labels").groupBy("doc_id")
    labels = labels.agg(F.expr("bool_or(quality = 0 OR toxic = 1) AS is_bad"))
    doc_id = F.regexp_extract(
        "url", r"^[^?#]*/(\d+)(?:\.\w+|/)?(?:[?#]|\z)", 1
    ).try_cast("long")
    page_docs = pages.select("page_id", "url", doc_id.alias("doc_id"))
    labelled_pages = lookup_join(
        page_docs, labels, ["doc_id"], "left", spread_by=["page_id"]
    )
    return url_filter.fit_path_tree(labelled_pages).judge(pages, URL_RULES)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by SimHash of 4-word shingles, with a maximum Hamming distance of 4."""
    clusters = simhash.near_duplicates(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition documents by source, language and size into 40 shards of similar byte size."""
    metadata = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        (F.octet_length(text_bytes()).cast("long") + 16).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.xxhash64(text_bytes()).alias("text_hash"),
    )
    dimensions = ["source", "lang", F.log2("size")]
    assignments = sharding.assign_shards(
        metadata, dimensions, shards=40, group="text_hash"
    )
    law = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", law, "shard", "slot", grown_shard
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming exact deduplication, marking the largest id per distinct text as kept."""
    source_path = table_path(data_dir, "documents")
    work_dir = new_folder(spark, "exact-duplicates")
    session = session_for_backlog(read_corpus(spark, data_dir, "documents"))
    ExactDeduplicator(session, source_path, work_dir).start().awaitTermination()
    groups = ExactDeduplicator(spark, source_path, work_dir).groups()
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return its token count and the digests of both results."""
    return with_token_columns(_read_documents(spark, data_dir)).drop("ids")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the held-out third."""
    score = quality.quality_score(quality_model(spark, data_dir)).alias("score")
    scored = _read_documents(spark, data_dir).select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and its first and last curriculum steps."""
    curriculum = build_curriculum(_read_documents(spark, data_dir))
    samples = mixing.training_order(curriculum).groupBy("row_key")
    steps = F.min("step").alias("first_step"), F.max("step").alias("last_step")
    report = curriculum.join(
        samples.agg(F.sum("size").alias("taken"), *steps), "row_key", "left"
    )
    return report.drop("row_key", "source", "positions").fillna({"taken": 0})


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first; hash the remaining text."""
    cleaned = remove_repeats(_read_documents(spark, data_dir), window=20)
    digest = F.sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors with cosine similarity >= 0.93; mark the smallest id as kept."""
    clusters = embedding_dedup.find_near_duplicates(
        read_corpus(spark, data_dir, "embeddings"), 0.93
    )
    return clusters.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def remove_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of 20+ code points found in 3+ documents; hash the remaining text."""
    cleaned = line_dedup.drop_shared_lines(
        _read_documents(spark, data_dir), min_docs=3, min_length=20
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 2,000 bigram and trigram collocations per language."""
    return collocations.find_collocations(
        _read_documents(spark, data_dir), max_words=3, min_count=10, top=2000
    )


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine training triples, using vectors whose ids are multiples of 100 as anchors.

    Each anchor gets five positives, each with ten hard negatives at 30% to 90% of its score.
    """
    is_anchor = F.col("vec_id") % 100 == 0
    score_range = (Fraction(30, 100), Fraction(90, 100))
    return hard_negatives.mine_hard_negatives(
        embeddings, is_anchor, positives=5, negatives=10, window=score_range
    )


def quality_model(spark: SparkSession, data_dir: str) -> ByteConvNet:
    """Train the quality model on the labelled documents, excluding the held-out third."""
    labels = read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    docs = read_corpus(spark, data_dir, "documents")
    return quality.fit_quality_model(
        docs, labels.selectExpr("doc_id", "quality AS label")
    )


def build_curriculum(docs: DataFrame) -> DataFrame:
    """Mix `docs` using `SOURCE_PLANS`, with a budget of 150% of their words and up to 2 epochs."""
    doc_sizes = mixing.compute_document_sizes(docs)
    ranked = number_rows(
        mixing.compute_source_sizes(doc_sizes), [], [F.asc_nulls_last("source")]
    )
    plan_index = ((F.col("row_number") - 1) % len(SOURCE_PLANS)).cast("int")
    weights, schedules = (
        F.lit(list(values)) for values in zip(*SOURCE_PLANS, strict=True)
    )
    sources = ranked.withColumns(
        {"weight": weights[plan_index], "schedule": schedules[plan_index]}
    )
    return mixing.assign_positions(
        doc_sizes, mixing.allocate_budget(sources, 1.5, max_epochs=2)
    )


def default_codec(spark: SparkSession, tokenizer_dir: str | None = None) -> BpeCodec:
    """Return the codec for `TOKENIZER_FILE` in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BpeCodec(spark, os.path.join(directory, TOKENIZER_FILE))


def with_token_columns(docs: DataFrame) -> DataFrame:
    """Return each document's token `ids`, token count, and digests of the ids and decoded text."""
    return (
        default_codec(docs.sparkSession)
        .round_trip(docs)
        .selectExpr(
            "doc_id",
            "ids",
            "bigint(array_size(ids)) AS n_tokens",
            "ids_sha256",
            "sha2(decoded, 256) AS decoded_sha256",
        )
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_scan(read_corpus(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
