import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from foliovec.llm import collocations, queries, sql
from foliovec.llm.de_bruijn import SEGMENT_DELIMITERS, DeBruijnGraph
from foliovec.llm.gram_blocks import Grams, extract_ngrams
from tests.helpers import sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    random_text,
    run_reference_sql,
    with_conflicting_columns,
)

TEXTS_SCHEMA = "lang string, text string"
LONG_PHRASE = " ".join(f"motto{i}" for i in range(21))


def reference_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercased):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts["und" if lang is None else lang, words[start:end]] += 1
    return counts


def reference_ranking(rows, max_words, min_count, top_k):
    counts = reference_counts(rows, max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for end in range(len(words) + 1)
        for start in range(end)
        if end - start < len(words) and 2 * count >= counts[lang, words[start:end]]
    }
    ranks, scored = Counter(), []
    for (lang, words), count in candidates.items():
        if (lang, words) not in subsumed:
            split_counts = [
                (counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            scores = [
                10**6 * count * count // (left * right) for left, right in split_counts
            ]
            weakest_split = split_counts[scores.index(min(scores))]
            scored.append(
                (-min(scores), -count, " ".join(words).encode(), lang, weakest_split)
            )
    for neg_score, neg_count, phrase, lang, weakest_split in sorted(scored):
        ranks[lang] += 1
        if ranks[lang] <= top_k:
            yield lang, ranks[
                lang
            ], phrase.decode(), -neg_count, *weakest_split, counts[lang, ()], -neg_score


def edge_case_rows():
    rng = random.Random(5)
    tokens = [
        "a",
        "B",
        "b",
        "é",
        "É",
        "z z",
        "🙂",
        "～",
        "c",
        ". ",
        ",",
        "\t",
        "\r\n",
        "?!",
    ]
    langs = ["en", None, "und", "", "a b+%20\n"]
    rows = [(lang, " ".join(rng.choices(tokens, k=300))) for lang in langs * 3]
    rows += [("en", text) for text in EDGE_CASE_TEXTS] * 3 + [
        ("en", f"{LONG_PHRASE}. New York")
    ] * 4
    return rows + [("de", "ha " * 40), ("de", "to and fro " * 9), ("fr", "seul")]


@pytest.mark.parametrize(
    ("max_words", "is_large"), [(2, False), (3, False), (3, True), (4, False)]
)
def test_edge_case_ranking_matches_reference(spark, request, max_words, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    docs_df = with_conflicting_columns(
        spark.createDataFrame(edge_case_rows(), TEXTS_SCHEMA),
        "words",
        "count",
        "phrase",
        "a",
    )
    actual = sorted_tuples(
        collocations.find_collocations(docs_df, max_words, min_count=3, top=60)
    )
    assert actual == sorted(reference_ranking(edge_case_rows(), max_words, 3, 60))


def test_graph_recovers_all_phrase_counts_for_long_text(spark):
    rows = [("en", random_text(1, 300_000, vocabulary=12)), ("en", "w1. w1 w2, w2")]
    graph = DeBruijnGraph.of(spark.createDataFrame(rows, TEXTS_SCHEMA), 3, min_count=1)
    actual = {
        (lang, tuple(words)): count for lang, words, count in graph.phrases().collect()
    }
    assert actual == reference_counts(rows, 3)


def test_paths_split_at_branches_and_segment_boundaries(spark):
    texts = [
        LONG_PHRASE,
        "a b c d e f",
        "a b c d x",
        "p q r s t u v",
        "q r",
        "t u v",
    ] * 2
    graph = DeBruijnGraph.of(
        spark.createDataFrame([("en", t) for t in texts], TEXTS_SCHEMA), 3, 2
    )
    path_counts = {" ".join(row.words): row["count"] for row in graph.paths.collect()}
    unshared_path_counts = dict.fromkeys(
        [LONG_PHRASE, "c d e f", "c d x", "p q r", "q r s t u"], 2
    )
    assert path_counts == unshared_path_counts | {"a b c d": 4, "t u v": 4}
    junctions = {" ".join(row.words) for row in graph.junctions.collect()}
    assert {"c d", "q r", "t u"} <= junctions and not {
        "b c",
        "motto3 motto4",
    } & junctions


def test_ngram_bucketing_is_deterministic_and_balances_hot_nodes():
    def get_ngram_buckets(text):
        (ngrams,) = extract_ngrams(
            pa.array(["en"]), pa.array([text]), 3, SEGMENT_DELIMITERS
        )
        blocks = ngrams.dealt(16)
        return {
            ngram: bucket
            for row, bucket in enumerate(blocks["bucket"].to_pylist())
            for ngram in Grams.of_blocks(blocks[row : row + 1], 3).texts.to_pylist()
        }

    segments = [f"of the {i:b}" for i in range(40_000)]
    bucket_by_ngram = get_ngram_buckets(".".join(segments))
    assert (
        get_ngram_buckets(".".join(segments[::-7])).items() <= bucket_by_ngram.items()
    )
    bucket_sizes = Counter(
        bucket
        for ngram, bucket in bucket_by_ngram.items()
        if ngram.startswith(b"en of the")
    )
    assert max(bucket_sizes.values()) < 1.1 * 40_000 / 16


@pytest.mark.parametrize(
    ("buckets", "kinds"), [(1, {True}), (250, {True, False}), (9999, {False})]
)
def test_compressed_and_uncompressed_blocks_round_trip(buckets, kinds):
    def get_ngram_weights(ngrams):
        return dict(zip(ngrams.texts.to_pylist(), ngrams.weights.tolist(), strict=True))

    text = " ".join(f"é{i % 3000}" for i in range(5000)).encode()
    (ngrams,) = extract_ngrams(
        pa.array(["en"]), pa.array([text]), 3, SEGMENT_DELIMITERS
    )
    blocks = ngrams.dealt(buckets)
    assert set(blocks["is_compressed"].to_pylist()) == kinds
    assert get_ngram_weights(Grams.of_blocks(blocks, 3)) == get_ngram_weights(
        Grams.total([ngrams])
    )
    assert get_ngram_weights(Grams.of_blocks(blocks, 2)) == {}


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**15 + 1
    left_count = 3 * 10**15 + 7
    right_count = 10**15 + 1
    schema = "lang string, phrase string, words array<string>, a long"
    candidates_df = spark.createDataFrame(
        [("en", "x y", ["x", "y"], phrase_count)], schema
    )
    count_rows = [("en", "x", left_count), ("en", "y", right_count)]
    counts_df = spark.createDataFrame(
        count_rows, "lang string, phrase string, count long"
    )
    (row,) = collocations._find_weakest_splits(candidates_df, counts_df).collect()
    assert row.score == 10**6 * phrase_count * phrase_count // (
        left_count * right_count
    )


@pytest.mark.parametrize(
    "rows", [[], [("en", None), (None, " . ")], [("en", "rare words")]]
)
def test_returns_empty_result_without_frequent_phrases(spark, rows):
    assert (
        collocations.find_collocations(
            spark.createDataFrame(rows, TEXTS_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    actual = sorted_tuples(queries.mine_collocations(spark, sample_dir))
    assert actual == run_reference_sql(sql.COLLOCATIONS, sample_dir) != []
