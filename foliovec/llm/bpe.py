"""Byte-level BPE using forced-boundary splitting, with the same ids as the `tokenizers` library.

Two bytes that are never adjacent in any token cannot be merged, so a text can be split between
them and the fragments encoded independently. This is used at two levels. Long documents are split
into parts that are encoded by different tasks. Within a task, all texts are split into fragments,
each distinct fragment is encoded once, and the ids are reassembled.
"""

import re
from collections.abc import Callable
from hashlib import sha256
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec.llm.bpe_vocabulary import Vocabulary
from foliovec.llm.corpus import byte_buffer, split_by_size, text_bytes

_PART_BYTES = 64 << 10
_BYTES_PER_BATCH = 2 << 20
_IDS_PER_BATCH = 1 << 20
_SPLIT_SEARCH_BYTES = 1024
# Lookup table by byte value: true except for UTF-8 continuation bytes, the apostrophe and a-z.
_IS_PART_START_BYTE = ~np.isin(
    range(256), [*range(0x80, 0xC0), *f"'{ascii_lowercase}".encode()]
)


class BpeCodec:
    """BPE encoder and decoder. Only the driver needs access to the tokenizer file."""

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary.load(tokenizer_file))

    def encode(self, docs: DataFrame, part_bytes: int = _PART_BYTES) -> DataFrame:
        """Return `doc_id` and token `ids` for every row of `docs` (`doc_id`, `text`).

        No tokens are added, and there is no truncation or padding. Special tokens in the text map
        to their ids. Texts longer than `part_bytes` are split across tasks; the rest are not
        shuffled.

        Null and empty texts produce no tokens, and invalid UTF-8 is treated as U+FFFD. Every row
        gets a result, even if its `doc_id` is null or duplicated. Other columns are ignored, and
        empty input gives an empty result.
        """
        return self._encoded(docs, part_bytes, lambda ids: F.struct(ids.alias("ids")))

    def round_trip(self, docs: DataFrame, part_bytes: int = _PART_BYTES) -> DataFrame:
        """Like `encode`, but also return the `decoded` text and the SHA-256 of the ids as uint32.

        Each text is encoded and decoded on the same worker, so its ids are sent to Spark only once.
        """
        broadcast_vocab = self._vocabulary

        @F.arrow_udf("struct<ids: array<int>, ids_sha256: string, decoded: binary>")
        def hash_and_decode(id_lists: pa.Array) -> pa.Array:
            digests = [
                sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in id_lists
            ]
            fields = [
                id_lists,
                pa.array(digests),
                _decode_to_bytes(broadcast_vocab.value, id_lists),
            ]
            return pa.StructArray.from_arrays(fields, ["ids", "ids_sha256", "decoded"])

        result = self._encoded(docs, part_bytes, hash_and_decode)
        return result.withColumn("decoded", _decode_utf8(F.col("decoded")))

    def decode(self, ids: Column | str) -> Column:
        """Return a column that decodes an array of token ids to text, including special tokens.

        A null array decodes to an empty string. Null and unknown ids are skipped, and invalid
        UTF-8 is replaced with U+FFFD.
        """
        broadcast_vocab = self._vocabulary

        @F.arrow_udf("binary")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return _decode_to_bytes(broadcast_vocab.value, id_lists)

        return _decode_utf8(decode_ids(ids))

    def _encoded(
        self, docs: DataFrame, part_bytes: int, build_struct: Callable[[Column], Column]
    ) -> DataFrame:
        """Tokenize each row and return its `doc_id` with the fields of `build_struct(ids)`."""
        broadcast_vocab = self._vocabulary

        @F.arrow_udf("array<int>")
        def tokenize(texts: pa.Array) -> pa.Array:
            batches = split_by_size(
                texts, pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH
            )
            return pa.concat_arrays(
                [encode_texts(broadcast_vocab.value, batch) for batch in batches]
            )

        @F.arrow_udf("array<binary>")
        def split_into_parts(texts: pa.Array) -> pa.Array:
            parts = [
                split_text(broadcast_vocab.value, text.as_py(), part_bytes)
                for text in texts
            ]
            return pa.array(parts, pa.list_(pa.binary()))

        def inline_result(ids: Column, num_rows: Column | int) -> Column:
            # A generator also stops the optimizer from re-encoding for each use of the result.
            return F.inline(F.array_repeat(build_struct(ids), num_rows))

        is_long = F.coalesce(F.octet_length("text"), F.lit(0)) > part_bytes
        text = text_bytes(F.make_valid_utf8("text"))
        short_docs = docs.filter(~is_long).select(
            "doc_id", inline_result(tokenize(text), 1)
        )
        long_docs = (
            docs.filter(is_long)
            .groupBy("doc_id", text.alias("text"))
            .agg(F.count("*").cast("int").alias("rows"))
            .withColumn("digest", F.sha2("text", 256))
            .select(
                "doc_id",
                "digest",
                "rows",
                F.posexplode(split_into_parts("text")).alias("place", "part"),
            )
            .repartition("digest", "doc_id", "place")
            .withColumn("encoded", F.struct("place", tokenize("part").alias("ids")))
            .groupBy("doc_id", "digest", "rows")
            .agg(F.sort_array(F.collect_list("encoded")).alias("in_order"))
            .select("doc_id", inline_result(F.flatten("in_order.ids"), F.col("rows")))
        )
        return short_docs.union(long_docs)


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Encode non-null UTF-8 `texts` as lists of token ids."""
    data, bounds = byte_buffer(texts)
    fragment_bounds = _fragment_bounds(vocabulary, data, bounds)
    buffers = [None, pa.py_buffer(fragment_bounds), pa.py_buffer(data)]
    fragments = pa.Array.from_buffers(
        pa.large_binary(), len(fragment_bounds) - 1, buffers
    ).dictionary_encode()

    distinct_data, distinct_bounds = byte_buffer(fragments.dictionary)
    ids = vocabulary.merge(distinct_data, distinct_bounds)
    special_indices = pc.index_in(
        pa.array(vocabulary.special_ids, pa.large_binary()), fragments.dictionary
    )
    for index, special_id in zip(
        special_indices.to_pylist(), vocabulary.special_ids.values(), strict=True
    ):
        if index is not None:
            start, end = distinct_bounds[index : index + 2]
            ids[start], ids[start + 1 : end] = special_id, -1
    token_starts = np.flatnonzero(ids >= 0)
    encoded = pa.ListArray.from_arrays(
        np.searchsorted(token_starts, distinct_bounds),
        ids[token_starts].astype(np.int32),
    ).take(fragments.indices)
    text_starts = encoded.offsets.take(np.searchsorted(fragment_bounds, bounds))
    return pa.ListArray.from_arrays(text_starts, encoded.values)


def split_text(vocabulary: Vocabulary, text: bytes, part_bytes: int) -> list[bytes]:
    """Split `text` into parts of about `part_bytes` without changing its tokenization.

    Any forced boundary that preserves pre-tokenization on both sides is a valid split point, so
    texts without spaces can be split too. This rules out splitting inside a character, after
    whitespace, or before anything that could be part of a contraction.
    """
    data = np.frombuffer(text, np.uint8)
    starts = [0]
    position = part_bytes
    while position < len(text):
        window = data[position - 1 : position + _SPLIT_SEARCH_BYTES]
        candidates = np.flatnonzero(
            vocabulary.is_forced_cut(window) & _IS_PART_START_BYTE[window[1:]]
        )
        for offset in (position + candidates).tolist():
            if not vocabulary.is_space(
                text[max(0, offset - 4) : offset].decode(errors="ignore")[-1]
            ):
                starts.append(offset)
                position = offset + part_bytes
                break
        else:
            position += _SPLIT_SEARCH_BYTES
    return [
        text[start:end] for start, end in zip(starts, [*starts[1:], None], strict=True)
    ]


def _fragment_bounds(
    vocabulary: Vocabulary, data: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the offsets of all text, special-token, word and forced boundaries."""
    special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
    special_pattern = re.compile(b"|".join(map(re.escape, special_tokens)) or b"(?!)")
    spans = [
        match.span()
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)
        for match in special_pattern.finditer(data, start, end)
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = vocabulary.is_forced_cut(data)
    is_boundary[
        vocabulary.word_starts(data, np.append(bounds, np.array(spans, int)))
    ] = True
    for start, end in spans:
        is_boundary[start + 1 : end] = False
    return np.flatnonzero(is_boundary)


def _decode_utf8(data: Column) -> Column:
    return F.make_valid_utf8(data.cast("string"))


def _decode_to_bytes(vocabulary: Vocabulary, id_lists: pa.ListArray) -> pa.Array:
    tokens = pa.array([*vocabulary.tokens, b""], pa.binary())
    batches = split_by_size(
        id_lists, pc.list_value_length(id_lists).fill_null(0).to_numpy(), _IDS_PER_BATCH
    )
    return pa.concat_arrays([_join_tokens(tokens, batch) for batch in batches])


def _join_tokens(tokens: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    empty_token_id = len(tokens) - 1
    token_bytes = tokens.take(
        np.where((ids < 0) | (ids > empty_token_id), empty_token_id, ids)
    )
    ends = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    return pc.binary_join(
        pa.ListArray.from_arrays(np.append(0, ends), token_bytes), b""
    )
