"""Remove boilerplate by deduplicating lines across documents, keeping each in one document.

The distinct hashes of repeated lines are partitioned into shards. Each shard is a minimal perfect
hash whose slots index three arrays: a fingerprint for membership checks, the line's document
frequency, and the ID of the document that keeps it. This takes about 20 bytes per line. Documents
then look up their lines in the index, so individual lines are never shuffled or joined as text.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from foliovec.llm.corpus import text_bytes
from foliovec.llm.perfect_hash import PerfectHash
from foliovec.scaling.joins import lookup_join
from foliovec.scaling.sizes import limit
from foliovec.scaling.tiles import BlockJoin
from foliovec.storage.workspace import materialize

_ARRAY_DTYPES = {
    "words": "<u8",
    "fingerprints": "<u8",
    "counts": "<u4",
    "keepers": "<i8",
}
_SHARD_SCHEMA = "shard int, widths array<int>, " + ", ".join(
    f"{name} binary" for name in _ARRAY_DTYPES
)
_LINE_SCHEMA = "doc_id bigint, text_hash bigint, line int, high bigint, low bigint"
_DUPLICATE_LINE_SCHEMA = "doc_id bigint, text_hash bigint, line int"
_CLEANED_SCHEMA = "struct<text: binary, n_lines: bigint, n_dropped: bigint>"

_NULL_ID = -(1 << 63)
_MAX_COUNT = (1 << 32) - 1
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def drop_shared_lines(
    docs: DataFrame, min_docs: int = 3, min_length: int = 20
) -> DataFrame:
    """Drop lines found in at least `min_docs` documents, except from the largest `doc_id`.

    Text is split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing
    A-Z, and are always kept if the result has fewer than `min_length` code points. Every row is
    returned with its cleaned `text`, original line count `n_lines`, and `n_dropped`.

    Null text counts as one empty line and is returned as an empty string. Long text is never
    truncated. Rows with the same ID count as one document but are cleaned separately, and a null
    ID sorts lowest. The document that keeps a line keeps every occurrence of it. Empty input
    returns an empty result. Other columns pass through, except that existing `n_lines` and
    `n_dropped` columns are overwritten.
    """
    return LineIndex.of(docs, min_length).clean(docs, min_docs)


class LineIndex(NamedTuple):
    """Index of lines found in two or more documents, stored as one row of arrays per shard.

    Each line is identified by a 128-bit hash. One half selects the shard and the other is the
    fingerprint, giving a false positive rate of 1 in 2^64 lookups.
    """

    shards: DataFrame
    shard_count: int
    min_length: int

    @classmethod
    def of(
        cls, docs: DataFrame, min_length: int = 20, shard_lines: int = 1 << 17
    ) -> "LineIndex":
        """Build the index from `docs` (`doc_id`, `text`), with about `shard_lines` lines per shard."""
        doc_lines = (
            _extract_line_hashes(docs, min_length)
            .select("high", "low", "doc_id")
            .distinct()
        )
        aggregates = F.count("*").alias("count"), F.max("doc_id").alias("keeper")
        shared_lines = (
            doc_lines.groupBy("high", "low").agg(*aggregates).filter("count > 1")
        )
        shared_lines = materialize(shared_lines, "recurring-lines")
        shard_count = 1 + shared_lines.count() // shard_lines
        by_shard = shared_lines.withColumn("shard", _shard_id(shard_count)).groupBy(
            "shard"
        )
        shards = materialize(
            by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA), "line-index"
        )
        return cls(shards, shard_count, min_length)

    def clean(self, docs: DataFrame, min_docs: int = 3) -> DataFrame:
        """Remove duplicate lines from `docs`, which may differ from the indexed documents.

        The index is broadcast if it fits within the broadcast limit. Otherwise, line hashes are
        shuffled to their shards and only the line numbers of duplicates are joined back.
        """
        if min_docs < 2:
            raise ValueError("A line is shared by two documents at least")
        index_size = self.shards.select(F.sum(sum(map(F.octet_length, _ARRAY_DTYPES))))
        can_broadcast = (index_size.first()[0] or 0) <= limit(
            docs.sparkSession, "broadcastBytes"
        )
        keyed_docs = docs.select(
            *_keyed_text_columns(), F.struct("*").dropFields("text").alias("row")
        )
        cleaned = (self._probe_in_place if can_broadcast else self._probe_by_shard)(
            keyed_docs, min_docs
        )
        output_columns = {name: F.col("row")[name] for name in docs.columns} | {
            "text": F.col("cleaned.text").cast("string"),
            "n_lines": F.col("cleaned.n_lines"),
            "n_dropped": F.col("cleaned.n_dropped"),
        }
        return cleaned.select(
            *(column.alias(name) for name, column in output_columns.items())
        )

    def _probe_in_place(self, keyed_docs: DataFrame, min_docs: int) -> DataFrame:
        broadcast_shards = keyed_docs.sparkSession.sparkContext.broadcast(
            _load_shards(self.shards.toArrow())
        )
        shard_count = self.shard_count
        min_length = self.min_length

        @F.arrow_udf(_CLEANED_SCHEMA)
        def clean(ids: pa.Array, texts: pa.Array) -> pa.Array:
            texts = texts.to_pylist()
            text_indices, line_numbers, hashes = _hash_lines(texts, min_length)
            shard_ids = hashes[:, 0].view(np.int64) % shard_count
            doc_ids = ids.to_numpy()[text_indices]
            is_duplicate = np.zeros(len(hashes), bool)
            for shard_id, shard in broadcast_shards.value.items():
                indices = np.flatnonzero(shard_ids == shard_id)
                is_duplicate[indices] = shard.is_surplus(
                    hashes[indices], doc_ids[indices], min_docs
                )
            split_points = np.searchsorted(
                text_indices[is_duplicate], np.arange(1, len(texts))
            )
            return _remove_lines(
                texts,
                [
                    n.tolist()
                    for n in np.split(line_numbers[is_duplicate], split_points)
                ],
            )

        return keyed_docs.withColumn("cleaned", clean("doc_id", "text"))

    def _probe_by_shard(self, keyed_docs: DataFrame, min_docs: int) -> DataFrame:
        def probe(lines: pa.Table, shard_table: pa.Table) -> pa.Table:
            (shard,) = _load_shards(shard_table).values()
            doc_ids = lines["doc_id"].to_numpy()
            return lines.filter(
                shard.is_surplus(_stack_hashes(lines), doc_ids, min_docs)
            )

        @F.arrow_udf(_CLEANED_SCHEMA)
        def clean(texts: pa.Array, lines_to_drop: pa.Array) -> pa.Array:
            return _remove_lines(texts.to_pylist(), lines_to_drop.to_pylist())

        join_keys = ["doc_id", "text_hash"]
        lines = _extract_line_hashes(keyed_docs, self.min_length).distinct()
        lines = materialize(
            lines.withColumn("shard", _shard_id(self.shard_count)), "line-probes"
        )
        schema = StructType.fromDDL(_DUPLICATE_LINE_SCHEMA)
        shard_join = BlockJoin(
            probe, schema, on=["shard"], row_id=schema.names, side_id=["shard"]
        )
        duplicates = shard_join.run_in_tiles(lines, self.shards).groupBy(join_keys)
        duplicates = duplicates.agg(F.collect_list("line").alias("surplus"))
        joined = lookup_join(
            keyed_docs, duplicates, join_keys, "left", spread_by=join_keys
        )
        return joined.withColumn("cleaned", clean("text", "surplus"))


class _Shard(NamedTuple):
    perfect_hash: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    def is_surplus(
        self, hashes: np.ndarray, doc_ids: np.ndarray, min_docs: int
    ) -> np.ndarray:
        """Flag lines that appear in at least `min_docs` documents and are kept in another one."""
        slots = self.perfect_hash.slots(hashes)
        is_member = (slots >= 0) & (self.fingerprints[slots] == hashes[:, 1])
        return (
            is_member
            & (self.counts[slots] >= min_docs)
            & (self.keepers[slots] != doc_ids)
        )


def _build_shard(lines: pa.Table) -> pa.Table:
    hashes = _stack_hashes(lines)
    perfect_hash = PerfectHash.of(hashes)
    slot_order = np.argsort(perfect_hash.slots(hashes))
    arrays = {
        "words": perfect_hash.words,
        "fingerprints": hashes[slot_order, 1],
        "counts": np.minimum(lines["count"].to_numpy()[slot_order], _MAX_COUNT),
        "keepers": lines["keeper"].to_numpy()[slot_order],
    }
    widths = pa.array([perfect_hash.widths], pa.list_(pa.int32()))
    serialized = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _ARRAY_DTYPES.items()
    }
    return pa.table({"shard": lines["shard"][:1], "widths": widths, **serialized})


def _load_shards(shard_table: pa.Table) -> dict[int, _Shard]:
    shards = {}
    for row in shard_table.to_pylist():
        words, *arrays = (
            np.frombuffer(row[name], dtype) for name, dtype in _ARRAY_DTYPES.items()
        )
        shards[row["shard"]] = _Shard(PerfectHash(words, row["widths"]), *arrays)
    return shards


def _shard_id(shard_count: int) -> Column:
    return F.pmod("high", F.lit(shard_count)).cast("int")


def _stack_hashes(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()]).view(
        np.uint64
    )


def _keyed_text_columns() -> list[Column]:
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID)).alias("doc_id")
    return [
        doc_id,
        F.xxhash64(text_bytes()).alias("text_hash"),
        text_bytes().alias("text"),
    ]


def _extract_line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_indices, line_numbers, hashes = _hash_lines(
                batch["text"].to_pylist(), min_length
            )
            high, low = hashes.view(np.int64).T
            doc_keys = {
                name: batch[name].take(text_indices) for name in ("doc_id", "text_hash")
            }
            yield pa.record_batch(
                doc_keys | {"line": line_numbers, "high": high, "low": low}
            )

    return docs.select(*_keyed_text_columns()).mapInArrow(hash_batches, _LINE_SCHEMA)


def _hash_lines(
    texts: list[bytes], min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, line number and hash of each normalized line meeting `min_length`."""
    positions, digests = [], []
    for text_index, text in enumerate(texts):
        for line_number, line in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            # A UTF-8 code point is at most four bytes, so only short lines need an exact count.
            if len(line) >= 4 * min_length or _count_code_points(line) >= min_length:
                positions += text_index, line_number
                digests.append(xxh3_128_digest(line))
    text_indices, line_numbers = np.array(positions, np.int32).reshape(-1, 2).T
    return (
        text_indices,
        line_numbers,
        np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2),
    )


def _count_code_points(line: bytes) -> int:
    return len(line.translate(None, _CONTINUATION_BYTES))


def _remove_lines(
    texts: list[bytes], lines_to_drop: list[list[int] | None]
) -> pa.StructArray:
    rows = []
    for text, line_numbers in zip(texts, lines_to_drop, strict=True):
        line_count, dropped = text.count(b"\n") + 1, set(line_numbers or ())
        if dropped:
            keep_mask = (
                line_number not in dropped for line_number in range(line_count)
            )
            text = b"\n".join(itertools.compress(text.split(b"\n"), keep_mask))
        rows.append((text, line_count, len(dropped)))
    fields = {"text": pa.binary(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
    return pa.array(rows, pa.struct(fields))
