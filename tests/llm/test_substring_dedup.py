from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foliovec.llm import queries, sql
from foliovec.llm.substring_dedup import remove_repeats
from foliovec.llm.suffix_automaton import SuffixAutomaton, encode_position
from tests.helpers import shuffle_row_counts
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
    run_reference_sql,
    with_conflicting_columns,
    split_words,
)


def reference_substring_dedup(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, words in sorted(
        (doc_id, split_words(text)) for doc_id, text in texts.items()
    ):
        removed = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word for index, word in enumerate(words) if index not in removed
        ]
    return deduplicated


def assert_matches_brute_force(spark, texts, window, **options):
    docs = with_conflicting_columns(
        spark.createDataFrame(texts.items(), DOCS_SCHEMA), "start", "shard", "stretches"
    )
    actual = remove_repeats(docs, window, **options).collect()
    expected = reference_substring_dedup(texts, window)
    assert {row.doc_id: split_words(row.text) for row in actual} == expected
    for row in actual:
        assert row.n_words == len(split_words(texts[row.doc_id]))
        assert row.n_removed == row.n_words - len(expected[row.doc_id])
        assert row.n_removed == sum(stop - start for start, stop in row.removed_spans)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=30)),
    st.integers(1, 5),
)
def test_automaton_flags_exactly_the_previously_seen_ngrams(excerpts, window):
    automaton, seen = SuffixAutomaton(), set()
    online_flags = [
        automaton.add(encode_position(n, 0), words, window)
        for n, words in enumerate(excerpts)
    ]
    for doc_id, words in enumerate(excerpts):
        for start, is_repeat in enumerate(
            automaton.repeats(encode_position(doc_id, 0), words, window)
        ):
            assert is_repeat == (
                (ngram := tuple(words[start : start + window])) in seen
            )
            assert is_repeat == online_flags[doc_id][start]
            seen.add(ngram)


def test_sample_documents_match_reference_sql(spark, sample_dir):
    actual = queries.remove_repeated_passages(spark, sample_dir).collect()
    assert sorted(actual) == run_reference_sql(sql.REPEATED_PASSAGES, sample_dir)


@pytest.mark.parametrize("broadcast_words", [0, 200, 1 << 18])
def test_duplicates_boilerplate_and_periodic_texts(spark, broadcast_words):
    passage = random_text(1, 60)
    boilerplate = random_text(2, 14)
    long_text = random_text(3, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(n, 9)}\n{boilerplate} {random_text(-n - 5000, 9)}"
            for n in range(10, 2300)
        ),
        *(apply_random_edits(passage, seed) for seed in range(2500)),
        *[random_text(4, 19), random_text(5, 20), random_text(6, 45)] * 40,
        long_text,
        apply_random_edits(long_text, 1, edits=20),
        f"{random_text(7, 25)} gap {random_text(7, 25)}",
        "echo " * 3000,
        "tick tock " * 11,
        "once " * 20,
    ]
    shuffled = {
        (index * 7919) % 10_007 - 5000: text for index, text in enumerate(texts)
    }
    assert_matches_brute_force(spark, shuffled, 20, broadcast_words=broadcast_words)


@pytest.mark.parametrize("window", [1, 7])
def test_texts_with_small_vocabulary(spark, window):
    texts = {
        doc_id: random_text(doc_id, doc_id % 50, vocabulary=3) for doc_id in range(120)
    }
    assert_matches_brute_force(spark, texts, window, broadcast_words=30)


def test_whitespace_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\n\na  b c\ty z"),
        (None, "a b c"),
        (3, None),
    ]
    deduplicated = remove_repeats(spark.createDataFrame(rows, DOCS_SCHEMA), window=3)
    assert deduplicated.orderBy("doc_id").collect() == [
        (None, "a b c", 3, 0, []),
        (1, "a b c", 3, 0, []),
        (1, "a b c", 3, 0, []),
        (2, "x\n\ny z", 6, 3, [(1, 4)]),
        (3, "", 0, 0, []),
    ]


def test_different_text_with_same_id_keeps_its_unique_words(spark):
    rows = [(0, "a b c"), (1, "a b c d e"), (1, "x y z q r")]
    actual = {
        row.text
        for row in remove_repeats(spark.createDataFrame(rows, DOCS_SCHEMA), 3).collect()
    }
    wins_tiebreak = (
        min(rows[1:], key=lambda row: sha256(row[1].encode()).digest()) == rows[1]
    )
    assert actual == {"a b c", "x y z q r", "d e" if wins_tiebreak else "a b c d e"}


def test_only_documents_with_a_repeated_anchor_are_shuffled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(doc_id, random_text(doc_id % 297, 40)) for doc_id in range(300)]
    deduplicated = remove_repeats(
        session.createDataFrame(rows, DOCS_SCHEMA), broadcast_words=0
    )
    assert sorted(row.doc_id for row in deduplicated.collect() if row.n_removed) == [
        297,
        298,
        299,
    ]
    assert 0 < max(shuffle_row_counts(deduplicated)) < 30


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []
