import os
import struct
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foliovec.llm import queries
from foliovec.llm.bpe import encode_texts, split_text
from foliovec.llm.bpe_vocabulary import Vocabulary
from tests.helpers import physical_plan
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
)

PIECES = [
    *" \n\t \x85\x1c'stdm1é!<|",
    "ll",
    "re",
    "ve",
    "the",
    "🙂",
    "  ",
    "<|endoftext|>",
]
TRICKY_TEXT = st.lists(st.sampled_from(PIECES) | st.characters(codec="utf-8")).map(
    "".join
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def vocabulary(tokenizer_file):
    return Vocabulary.load(tokenizer_file)


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(TRICKY_TEXT, min_size=1, max_size=6))
def test_batch_encoding_matches_reference(vocabulary, library, texts):
    encoded = encode_texts(vocabulary, pa.array(texts))
    assert encoded.to_pylist() == [reference_token_ids(library, text) for text in texts]


def test_splitting_edge_case_texts_preserves_token_ids(vocabulary, library):
    rng = np.random.default_rng(0)
    for part_bytes in (1, 7, 50):
        text = "".join(rng.choice(PIECES, 20_000))
        parts = split_text(vocabulary, text.encode(), part_bytes)
        token_ids = encode_texts(vocabulary, pa.array(parts)).flatten()
        assert len(parts) > 100 and token_ids.to_pylist() == reference_token_ids(
            library, text
        )


@settings(deadline=None, max_examples=400)
@given(text=TRICKY_TEXT)
def test_splitting_at_every_safe_boundary_preserves_token_ids(
    vocabulary, library, text
):
    parts = split_text(vocabulary, text.encode(), part_bytes=1)
    assert encode_texts(
        vocabulary, pa.array(parts)
    ).flatten().to_pylist() == reference_token_ids(library, text)


@pytest.mark.parametrize(
    "alphabet", ["的一是不了人我在。\u3000", "абвгд ", "QZXqzx019+/"]
)
def test_splits_long_texts_without_ascii_words(vocabulary, library, alphabet):
    text = "".join(np.random.default_rng(0).choice(list(alphabet), 30_000))
    parts = split_text(vocabulary, text.encode(), part_bytes=1000)
    assert max(map(len, parts)) < 1200
    assert encode_texts(
        vocabulary, pa.array(parts)
    ).flatten().to_pylist() == reference_token_ids(library, text)


def test_encodes_long_fragments_without_guaranteed_token_boundaries(
    vocabulary, library
):
    letters = "".join(np.random.default_rng(0).choice(list("etaoin"), 5000))
    texts = [
        "a" * 20_001,
        "=" * 777,
        "\n" * 301,
        "ab" * 33,
        "0" * 64,
        "0" * 65,
        letters,
    ]
    encoded = encode_texts(vocabulary, pa.array(texts))
    assert encoded.to_pylist() == [reference_token_ids(library, text) for text in texts]


def test_sample_documents_match_reference(spark, sample_dir, library):
    expected = []
    for doc in table(sample_dir, "documents"):
        ids = reference_token_ids(library, doc["text"])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = library.decode(ids, False).encode()
        digests = sha256(packed).hexdigest(), sha256(decoded).hexdigest()
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sorted(queries.tokenize_documents(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_edge_case_and_long_rows_round_trip(spark, library):
    long_text = random_text(1, 30_000) + "<|endoftext|>"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (9, long_text),
        (9, long_text),
        (9, long_text + "x"),
        (None, long_text),
        (3, "one"),
    ]
    codec = queries.default_codec(spark)
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "ids", "place", "part", "digest"
    )
    actual = (
        codec.encode(docs_df, part_bytes=999)
        .withColumn("text", codec.decode("ids"))
        .collect()
    )
    expected = [
        (doc_id, tuple(reference_token_ids(library, text)), text or "")
        for doc_id, text in rows
    ]
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in actual
    ) == Counter(expected)


def test_text_is_encoded_once_when_token_ids_are_reused(spark):
    codec = queries.default_codec(spark)
    docs_df = spark.createDataFrame([(1, "text")], DOCS_SCHEMA)
    reused_ids_df = codec.encode(docs_df).select(
        F.array_size("ids"), codec.decode("ids")
    )
    # Each plan has two encoder calls: one for whole short texts and one for parts of long texts.
    for plan in map(
        physical_plan, (reused_ids_df, queries.with_token_columns(docs_df))
    ):
        assert plan.count("token_ids(") == 2


def test_decodes_malformed_sequences(spark, library):
    truncated_ids = reference_token_ids(library, "a 日")[:-1]
    rows = [(None,), ([64, None, -1, 99_999],), (truncated_ids,)]
    ids_df = spark.createDataFrame(rows, "ids array<int>")
    decoded = ids_df.select(queries.default_codec(spark).decode("ids")).collect()
    assert decoded == [("",), ("a",), (library.decode(truncated_ids),)]


def test_handles_empty_table_and_rejects_unsupported_tokenizer(spark):
    assert (
        queries.default_codec(spark)
        .encode(spark.createDataFrame([], DOCS_SCHEMA))
        .collect()
        == []
    )
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
