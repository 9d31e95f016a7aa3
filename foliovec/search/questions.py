"""Search pages with free-text questions."""

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliovec.functions.arrays import from_matrices
from foliovec.functions.names import stem
from foliovec.functions.vectors import sum_vectors, l2_normalize
from foliovec.media.encoders import TextEncoder
from foliovec.scaling.joins import lookup_join
from foliovec.scaling.sizes import repartition_scan
from foliovec.schemas import VECTOR_SIZE
from foliovec.search.cosine import (
    DEFAULT_DEPTH,
    nearest_pages,
    select_searchable_points,
)
from foliovec.search.tokens import find_top_pages
from foliovec.storage.workspace import materialize


def encode_questions(questions: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Add token `embeddings` for each `question` so the rows can be used as search queries.

    The result is materialized, so the model runs only once across subsequent searches. A question
    that is null or has no tokens gets an empty matrix, which every search skips.
    """

    @F.arrow_udf("array<array<float>>")
    def encode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            batches = itertools.batched(
                texts.fill_null("").to_pylist(), encoder.batch_size
            )
            yield from_matrices(
                [matrix for batch in batches for matrix in encoder.encode_text(batch)]
            )

    return materialize(
        questions.withColumn("embeddings", encode("question")), "questions"
    )


def fit_word_vectors(points: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Fit a `vector` for each `word` in the file names: the L2-normalized sum of its page vectors."""
    words = F.explode(F.array_distinct(_tokenize(stem("filename")))).alias("word")
    occurrences = select_searchable_points(
        repartition_scan(points), "filename", size=size
    ).select(words, "vector")
    sums = occurrences.groupBy("word").agg(sum_vectors("vector", size).alias("vector"))
    return sums.withColumn("vector", l2_normalize("vector"))


def encode_by_words(questions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Encode questions without a model, using one token per distinct word found in `vocabulary`.

    An alternative to `encode_questions` that uses the output of `fit_word_vectors`. Questions with
    no in-vocabulary words are dropped.
    """
    words = questions.select(
        "query_id", "question", F.explode(_tokenize("question")).alias("word")
    )
    matched_words = lookup_join(
        words.distinct(), vocabulary, ["word"], "inner", spread_by=["query_id"]
    )
    tokens = F.sort_array(F.collect_list(F.struct("word", "vector")))["vector"]
    encoded = matched_words.groupBy("query_id", "question").agg(
        tokens.alias("embeddings")
    )
    return materialize(encoded, "questions")


def answer_questions(
    questions: DataFrame,
    encoder: TextEncoder | None,
    points: DataFrame,
    pages: DataFrame | None = None,
    depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Return the top pages for each (`query_id`, `question`).

    Hits with `method` 'pooled' come from the stored `points`. If `pages` provides full token
    matrices, hits with `method` 'late' are included too. Without an `encoder`, questions are
    encoded with word vectors fitted from the file names.
    """
    if encoder is None:
        queries = encode_by_words(questions, fit_word_vectors(points))
        size = VECTOR_SIZE
    else:
        queries = encode_questions(questions, encoder)
        size = encoder.dimension
    output_columns = ["hit_rank", "document_id", "page_number", "score"]
    pooled_hits = nearest_pages(points, queries, depth, size)
    hits = pooled_hits.selectExpr("query_id", "'pooled' AS method", *output_columns)
    if pages is not None:
        late_hits = find_top_pages(pages, queries, depth, size)
        hits = hits.union(
            late_hits.selectExpr("query_id", "'late' AS method", *output_columns)
        )
    return queries.select("query_id", "question").join(hits, "query_id")


def _tokenize(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+|\p{N}+"), 0)
