"""In-memory weighted n-grams and their serialized block format for Spark shuffles.

An n-gram is encoded as its language and a fixed number of words, each followed by one space. If
its text segment ends early, it is padded with empty words. Concatenated n-grams therefore need no
extra metadata, and a whole block is shuffled as one value instead of one row per n-gram.
Hash partitioning leaves little repetition in a block for Spark's default codec to exploit, so
large blocks are compressed with Zstandard, which also applies entropy coding.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from zstandard import ZstdCompressor, ZstdDecompressor

from foliovec.llm.corpus import byte_buffer

BLOCK_SCHEMA = (
    "bucket int, length int, is_compressed boolean, grams binary, weights binary"
)

_SPACE = ord(" ")
_GRAMS_PER_BATCH = 1 << 18
_COMPRESSION_THRESHOLD = 256
# Odd multipliers: the 32-bit FNV prime, and 2^32 divided by the golden ratio.
_BASE, _SCRAMBLE = 0x01000193, 0x9E3779B1


class Grams(NamedTuple):
    """A batch of weighted n-grams, each of `length` words."""

    length: int
    texts: pa.LargeBinaryArray
    weights: np.ndarray

    @classmethod
    def of_blocks(cls, blocks: pa.RecordBatch, length: int) -> "Grams":
        """Deserialize the blocks that contain n-grams of the given `length`."""
        matching = blocks.filter(pc.equal(blocks["length"], length))
        payloads = _recode_blocks(
            matching["grams"], matching["is_compressed"], ZstdDecompressor().decompress
        )
        data = byte_buffer(payloads)[0]
        ends = np.flatnonzero(data == _SPACE)[length :: length + 1] + 1
        weights = np.frombuffer(byte_buffer(matching["weights"])[0], "<i8")
        return cls(length, _to_binary_array(data, np.append(0, ends)), weights)

    @classmethod
    def total(cls, parts: Iterable["Grams"]) -> "Grams":
        """Aggregate one or more parts, merging whenever the pending ones outgrow the running total."""
        buffered = []
        for part in parts:
            if sum(len(pending.texts) for pending in buffered[1:]) > len(
                (buffered or [part])[0].texts
            ):
                buffered = [cls._summed(buffered)]
            buffered.append(part)
        return cls._summed(buffered)

    @classmethod
    def _summed(cls, parts: list["Grams"]) -> "Grams":
        encoded = pa.concat_arrays([part.texts for part in parts]).dictionary_encode()
        sums = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(
            sums, encoded.indices.to_numpy(), np.concatenate([p.weights for p in parts])
        )
        return cls(parts[0].length, encoded.dictionary, sums)

    def frequent(self, min_count: int) -> "Grams":
        """Return the n-grams with a weight of at least `min_count`, excluding padded ones."""
        is_padded = pc.ends_with(self.texts, "  ").to_numpy(zero_copy_only=False)
        indices = np.flatnonzero((self.weights >= min_count) & ~is_padded)
        return Grams(self.length, self.texts.take(indices), self.weights[indices])

    def without_last_word(self) -> "Grams":
        """Drop the last word of each n-gram, preserving its weight."""
        data, offsets = byte_buffer(self.texts)
        prefix_ends = (
            np.flatnonzero(data == _SPACE)[self.length - 1 :: self.length + 1] + 1
        )
        prefixes_and_suffixes = _to_binary_array(
            data, np.append(0, np.column_stack([prefix_ends, offsets[1:]]))
        )
        return Grams(self.length - 1, prefixes_and_suffixes[::2], self.weights)

    def dealt(self, num_buckets: int) -> pa.RecordBatch:
        """Sum the weights per n-gram and hash-partition the result into one block per bucket."""
        aggregated = Grams.total([self])
        return aggregated.packed(
            _hash_texts(aggregated.texts).astype(np.int64) * num_buckets >> 32
        )

    def packed(self, bucket_ids: np.ndarray) -> pa.RecordBatch:
        """Serialize the n-grams into one block per bucket, as assigned by `bucket_ids`."""
        order = np.argsort(bucket_ids, kind="stable")
        bucket_bounds = np.flatnonzero(
            np.diff(bucket_ids[order], prepend=-1, append=-1)
        )
        data, offsets = byte_buffer(self.texts.take(order))
        weights = self.weights[order].astype("<i8").view(np.uint8)
        payloads = _to_binary_array(data, offsets[bucket_bounds]).cast(pa.binary())
        should_compress = pc.greater_equal(
            pc.binary_length(payloads), _COMPRESSION_THRESHOLD
        )
        blocks = {
            "bucket": bucket_ids[order[bucket_bounds[:-1]]].astype(np.int32),
            "length": np.full(len(bucket_bounds[:-1]), self.length, np.int32),
            "is_compressed": should_compress,
            "grams": _recode_blocks(
                payloads, should_compress, ZstdCompressor(level=1).compress
            ),
            "weights": _to_binary_array(weights, 8 * bucket_bounds).cast(pa.binary()),
        }
        return pa.record_batch(blocks)


def extract_ngrams(
    langs: pa.Array, texts: pa.Array, length: int, delimiters: bytes
) -> Iterator[Grams]:
    """Yield the n-gram starting at each word of `texts`, in batches of bounded size.

    Lowercases A-Z, splits segments on any byte in `delimiters`, and tokenizes on spaces and tabs.
    `langs` must not contain spaces.
    """
    translation = bytes.maketrans(
        b"\t" + delimiters, b" " + delimiters[:1] * len(delimiters)
    ).lower()
    data, offsets = byte_buffer(texts)
    segments = pc.split_pattern(
        _to_binary_array(data.tobytes().translate(translation), offsets), delimiters[:1]
    )
    doc_indices = pc.list_parent_indices(segments)
    tokens = pc.split_pattern(segments.flatten(), " ")
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word)
    segment_ids = pc.list_parent_indices(tokens).filter(is_word)
    segment_ids = segment_ids.to_numpy()
    langs = langs.cast(pa.large_binary())
    empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))

    for batch_start in range(0, len(words), _GRAMS_PER_BATCH):
        starts = np.arange(batch_start, min(batch_start + _GRAMS_PER_BATCH, len(words)))
        columns = [langs.take(doc_indices.take(segment_ids[starts]))]
        for positions in (starts + offset for offset in range(length)):
            is_padding = (positions >= len(words)) | (
                segment_ids.take(positions, mode="clip") != segment_ids[starts]
            )
            columns.append(words.take(pa.array(positions, mask=is_padding)))
        joined = pc.binary_join_element_wise(
            *columns, empty, space, null_handling="replace"
        )
        yield Grams(length, joined, np.ones(len(starts), np.int64))


def _to_binary_array(
    data: np.ndarray | bytes, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), max(len(offsets) - 1, 0), buffers)


def _recode_blocks(
    blocks: pa.Array, mask: pa.Array, recode: Callable[[bytes], bytes]
) -> pa.Array:
    recoded = pa.array(map(recode, blocks.filter(mask).to_pylist()), blocks.type)
    return pc.replace_with_mask(blocks, mask, recoded)


def _hash_texts(texts: pa.LargeBinaryArray) -> np.ndarray:
    """Compute a 32-bit polynomial hash of each non-empty text in a few vectorized passes."""
    hashes = [np.empty(0, np.uint32)]
    for start in range(0, len(texts), _GRAMS_PER_BATCH >> 4):
        data, offsets = byte_buffer(texts[start : start + (_GRAMS_PER_BATCH >> 4)])
        powers = np.cumprod(np.full(len(data), _BASE, np.uint32), dtype=np.uint32)
        sums = np.add.reduceat(powers * data, offsets[:-1], dtype=np.uint32)
        # Align every sum to the power at the end of the buffer, then divide out that common factor.
        hashes.append(
            sums * powers[::-1][offsets[:-1]] * pow(_BASE, -len(data), 1 << 32)
        )
    all_hashes = np.concatenate(hashes)
    return (all_hashes ^ (all_hashes >> 15)) * _SCRAMBLE
