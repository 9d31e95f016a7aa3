"""Deduplicate repeated passages using matching statistics against suffix automata.

Matching every document against the automaton of every shard would be quadratic in the corpus
size. Instead, each window of words gets an anchor: the minimum hash of its word n-grams. Equal
windows have equal anchors, so anchors identify candidate matches and the reference shard that
can contain them. Anchors are only used for routing; the automata verify matches on the words.

- The shard of the most frequent passages has a fixed size. Its automaton is broadcast and
  matched map-side, which avoids shuffling boilerplate into one partition.
- The number of other shards grows with the corpus. Their automata are built on the executors,
  and only candidate excerpts are shuffled to them.

A document with no repeated anchor is processed without a shuffle, provided that the ids of the
candidate documents can be broadcast.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from foliovec.llm.buckets import rebatch_by_key
from foliovec.llm.corpus import text_bytes
from foliovec.llm.suffix_automaton import SuffixAutomaton, encode_position
from foliovec.scaling.joins import flag_keys, lookup_join
from foliovec.storage.workspace import materialize

# A stretch is a range of windows: those starting at word offsets in [`start`, `stop`).
_STRETCH_FIELDS = [("doc_id", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())]
_EXCERPT_SCHEMA = pa.schema(
    [*_STRETCH_FIELDS, ("shard", pa.int64()), ("words", pa.binary())]
)
_STRETCH_DDL = "doc_id long, start int, stop int"
_RESULT_DDL = (
    "doc_id long, text binary, n_words long, n_removed long,"
    " removed_spans array<struct<start: int, stop: int>>"
)

# These limits bound the shard size. A rare anchor is sharded by the text block of its first
# occurrence, so a copied passage is shuffled as one excerpt. A frequent anchor gets its own shard.
# Above the frequent threshold, each distinct window gets its own shard.
_BLOCK_WINDOWS = 1024
_RARE_ANCHOR_THRESHOLD = 32
_FREQUENT_ANCHOR_THRESHOLD = 2048

_BROADCAST_BYTES_PER_WORD = 64
_MAX_CACHE_BYTES = 16 << 20
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_TRUE_RUN_PATTERN = re.compile(b"\x01+")


def remove_repeats(
    docs: DataFrame, window: int = 20, broadcast_words: int = 1 << 18
) -> DataFrame:
    """Remove all words in duplicate windows from `docs` (integer `doc_id`, `text`).

    A window is `window` consecutive words, compared without normalisation. It is a duplicate if it
    also occurs in a document with a smaller id, or earlier in the same document. Matching uses the
    original input, before any removal. For each row, returns `doc_id`, the remaining `text` with
    its whitespace preserved, `n_words`, `n_removed` and the maximal `removed_spans` as word
    offsets. `broadcast_words` limits the broadcast shard size and does not affect the result.

    Null text is treated as empty, and long texts are never truncated. Rows with the same id and
    text count as one document and all get the same spans. If different texts share an id, only the
    one with the lowest SHA-256 takes part in matching. The others, and rows with a null id, are
    returned unchanged and cause no removals. Other columns are ignored, and empty input gives an
    empty result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    orderable, unorderable = _split_orderable_rows(
        docs.select("doc_id", text_bytes().alias("text"))
    )
    ranges = orderable.mapInArrow(
        partial(_winnow_documents, window=window),
        f"{_STRETCH_DDL}, anchor long, sightings int",
    )
    ranges = materialize(ranges, "stretches")
    anchors = materialize(_find_repeated_anchors(ranges), "anchors")
    common = _broadcast_common_shard(orderable, anchors, window, broadcast_words)

    candidates = lookup_join(
        ranges,
        anchors.select("anchor", "shard"),
        ["anchor"],
        "inner",
        ["doc_id", "start"],
    )
    candidates = materialize(
        _group_by_document(candidates, "start", "stop", "shard"), "suspects"
    )
    flagged = flag_keys(orderable, candidates, ["doc_id"], "is_suspect")
    # Both joins on the candidate documents reuse this plan, so Spark shuffles the texts only once.
    candidate_docs = flagged.filter("is_suspect").drop("is_suspect")
    passthrough_docs = (
        flagged.filter("NOT is_suspect").drop("is_suspect").union(unorderable)
    )
    docs_with_ranges = candidate_docs.join(candidates, "doc_id")
    # Sort for determinism, so a retried task routes each excerpt the same way.
    routed = docs_with_ranges.sortWithinPartitions("doc_id").mapInArrow(
        partial(_match_or_route, common=common, window=window),
        f"{_STRETCH_DDL}, shard long, words binary",
    )
    duplicates = (
        routed.repartition("shard")
        .sortWithinPartitions("shard", "doc_id", "start")
        .mapInArrow(partial(_match_in_shards, window=window), _STRETCH_DDL)
    )
    return (
        candidate_docs.join(
            _group_by_document(duplicates, "start", "stop"), "doc_id", "left"
        )
        .unionByName(passthrough_docs, allowMissingColumns=True)
        .mapInArrow(partial(_remove_repeated_spans, window=window), _RESULT_DDL)
        .withColumn("text", F.col("text").cast("string"))
    )


def _split_orderable_rows(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into orderable and unorderable. Texts are compared only for duplicate ids."""
    is_orderable, digest, annotated = F.isnotnull("doc_id"), F.sha2("text", 256), docs
    by_id = docs.filter(is_orderable).groupBy("doc_id")
    duplicate_ids = by_id.agg(
        F.min(digest).alias("holder"), F.count("*").alias("rows")
    ).filter("rows > 1")
    if not duplicate_ids.isEmpty():
        annotated = lookup_join(
            docs, duplicate_ids, ["doc_id"], "left", spread_by=["text"]
        )
        is_orderable &= F.isnull("holder") | (F.col("holder") == digest)
    return tuple(
        annotated.filter(cond).select("doc_id", "text")
        for cond in (is_orderable, ~is_orderable)
    )


def _find_repeated_anchors(ranges: DataFrame) -> DataFrame:
    """Return repeated anchors with their `first` window range and nullable `shard`."""
    anchor_stats = ranges.groupBy("anchor").agg(
        F.sum("sightings").alias("sightings"),
        F.min(F.struct("doc_id", "start", "stop")).alias("first"),
    )
    block = F.xxhash64("first.doc_id", F.floor(F.col("first.start") / _BLOCK_WINDOWS))
    shard = F.when(F.col("sightings") <= _RARE_ANCHOR_THRESHOLD, block)
    shard = shard.when(
        F.col("sightings") <= _FREQUENT_ANCHOR_THRESHOLD, F.col("anchor")
    )
    return anchor_stats.filter("sightings > 1").withColumn("shard", shard)


def _group_by_document(ranges: DataFrame, *fields: str) -> DataFrame:
    return ranges.groupBy("doc_id").agg(
        F.collect_set(F.struct(*fields)).alias("stretches")
    )


def _broadcast_common_shard(
    docs: DataFrame, anchors: DataFrame, window: int, max_words: int
) -> Broadcast:
    """Broadcast an automaton built from the first occurrences of the most frequent anchors."""
    top_anchors = anchors.orderBy(F.desc("sightings"), "first").limit(
        max_words // (2 * window)
    )
    first_ranges = top_anchors.select("first.*")
    first_ranges = first_ranges.withColumn(
        "stop", F.least("stop", F.col("start") + window)
    )

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, words, window_mask, _ in _iter_documents(batch, window):
                for start, stop in _find_true_runs(window_mask):
                    excerpt = words[start : stop + window - 1]
                    if sum(map(len, excerpt)) <= _BROADCAST_BYTES_PER_WORD * len(
                        excerpt
                    ):
                        rows.append((doc_id, start, stop, None, b" ".join(excerpt)))
            yield _to_record_batch(rows, _EXCERPT_SCHEMA)

    source_docs = docs.join(
        F.broadcast(_group_by_document(first_ranges, "start", "stop")), "doc_id"
    )
    excerpts = source_docs.mapInArrow(
        extract_excerpts, f"{_STRETCH_DDL}, shard long, words binary"
    )
    automaton = SuffixAutomaton()
    for row in sorted(excerpts.dropDuplicates(["doc_id", "start"]).collect()):
        automaton.add(
            encode_position(row.doc_id, row.start), bytes(row.words).split(), window
        )
    return docs.sparkSession.sparkContext.broadcast(automaton)


def _winnow_documents(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Group consecutive windows that share an anchor into ranges (winnowing, Schleimer et al.)."""
    ngram_size = max(1, 2 * window // 5)
    powers = np.cumprod(np.full(ngram_size, _HASH_BASE))
    schema = pa.schema(
        [*_STRETCH_FIELDS, ("anchor", pa.int64()), ("sightings", pa.int32())]
    )
    for batch in batches:
        doc_ranges = []
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), batch["text"], strict=True
        ):
            if len(words := text.as_py().split()) < window:
                continue
            word_hashes = np.fromiter(
                map(xxh3_64_intdigest, words), np.uint64, len(words)
            )
            ngram_hashes = np.convolve(word_hashes, powers, "valid").view(np.int64)
            min_indices = sliding_window_view(
                ngram_hashes, window - ngram_size + 1
            ).argmin(1)
            anchors = ngram_hashes[
                min_indices := min_indices + np.arange(len(min_indices))
            ]
            boundaries = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            starts = np.append(0, boundaries)
            stops = np.append(boundaries, len(anchors))
            # In periodic text an anchor repeats within one range, so its windows may repeat too.
            occurrences = 1 + (min_indices[starts] != min_indices[stops - 1])
            doc_ranges.append(
                (
                    np.full(len(starts), doc_id),
                    starts,
                    stops,
                    anchors[starts],
                    occurrences,
                )
            )
        if doc_ranges:
            yield pa.record_batch(
                list(map(np.concatenate, zip(*doc_ranges, strict=True))), schema
            )


def _match_or_route(
    batches: Iterator[pa.RecordBatch], common: Broadcast, window: int
) -> Iterator[pa.RecordBatch]:
    """Match windows against the broadcast automaton and route unmatched ones to their shards.

    Confirmed duplicate ranges are emitted with null `words`. Identical excerpts are deduplicated
    within a task, so only the earliest is shuffled.
    """
    excerpt_cache, cache_bytes = {}, 0
    for batch in batches:
        rows = []
        for doc_id, words, is_candidate, ranges in _iter_documents(batch, window):
            if cache_bytes > _MAX_CACHE_BYTES:
                excerpt_cache, cache_bytes = {}, 0
            is_duplicate = np.zeros_like(is_candidate)
            for start, stop in _find_true_runs(is_candidate):
                candidate_words = words[start : stop + window - 1]
                corpus_pos = encode_position(doc_id, start)
                is_duplicate[start:stop] = common.value.repeats(
                    corpus_pos, candidate_words, window
                )
            for start, stop, shard in _merge_windows_by_shard(
                is_candidate & ~is_duplicate, ranges
            ):
                excerpt = b" ".join(words[start : stop + window - 1])
                corpus_pos = encode_position(doc_id, start)
                if excerpt_cache.get(excerpt, corpus_pos) < corpus_pos:
                    is_duplicate[start:stop] = True
                elif excerpt_cache.get(excerpt) != corpus_pos:
                    excerpt_cache[excerpt], cache_bytes = corpus_pos, cache_bytes + len(
                        excerpt
                    )
                    shard = shard or xxh3_64_intdigest(excerpt) >> 1
                    rows.append((doc_id, start, stop, shard, excerpt))
            rows += [
                (doc_id, start, stop, doc_id, None)
                for start, stop in _find_true_runs(is_duplicate)
            ]
        yield _to_record_batch(rows, _EXCERPT_SCHEMA)


def _merge_windows_by_shard(
    is_unmatched: np.ndarray, ranges: list[tuple]
) -> Iterator[tuple[int, int, int]]:
    """Merge adjacent unmatched windows by shard. Shard 0 means unassigned and is never merged."""
    shards = np.zeros(len(is_unmatched), np.int64)
    for start, stop, shard in ranges:
        shards[start:stop] = shard
    is_run_start = shards == 0
    is_run_start[1:] |= (shards[1:] != shards[:-1]) | (
        is_unmatched[1:] != is_unmatched[:-1]
    )
    is_run_start[::_BLOCK_WINDOWS] = True
    starts = np.flatnonzero(is_run_start)
    runs = np.column_stack(
        [starts, np.append(starts, len(is_run_start))[1:], shards[starts]]
    )
    return map(tuple, runs[is_unmatched[starts]].tolist())


def _match_in_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicate ranges in each shard, incrementally adding unseen windows to its automaton."""
    for batch, bounds in rebatch_by_key(batches, ["shard"]):
        excerpts = list(zip(*batch.to_pydict().values(), strict=True))
        rows = []
        for shard_start, shard_stop in pairwise(bounds.tolist()):
            automaton = SuffixAutomaton()
            for doc_id, start, stop, _, excerpt in excerpts[shard_start:shard_stop]:
                if excerpt is None:
                    rows.append((doc_id, start, stop))
                    continue
                words = excerpt.split()
                corpus_pos = encode_position(doc_id, start)
                is_duplicate = automaton.repeats(corpus_pos, words, window)
                for low, high in _find_true_runs(~is_duplicate):
                    new_words = words[low : high + window - 1]
                    is_duplicate[low:high] = automaton.add(
                        corpus_pos + low, new_words, window
                    )
                rows += [
                    (doc_id, start + low, start + high)
                    for low, high in _find_true_runs(is_duplicate)
                ]
        yield _to_record_batch(rows, pa.schema(_STRETCH_FIELDS))


def _remove_repeated_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Merge each document's duplicate windows into maximal spans and remove them from its text."""
    spans_type = pa.list_(pa.struct(_STRETCH_FIELDS[1:]))
    count_fields = [("n_words", pa.int64()), ("n_removed", pa.int64())]
    schema = pa.schema(
        [
            _STRETCH_FIELDS[0],
            ("text", pa.binary()),
            *count_fields,
            ("removed_spans", spans_type),
        ]
    )
    for batch in batches:
        rows = []
        for doc_id, text, ranges in _rows(batch):
            is_removed = _coverage_mask(ranges, len(text.split()), reach=window - 1)
            spans = _find_true_runs(is_removed)
            rows.append(
                (
                    doc_id,
                    _remove_word_spans(text, spans),
                    len(is_removed),
                    is_removed.sum(),
                    spans,
                )
            )
        yield _to_record_batch(rows, schema)


def _remove_word_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the words in `spans`, and their trailing whitespace, from `text`."""
    if not spans:
        return text
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    offsets = [0, *word_starts[np.ravel(spans)].tolist(), len(text)]
    return b"".join(
        text[start:stop]
        for start, stop in zip(offsets[::2], offsets[1::2], strict=True)
    )


def _iter_documents(
    batch: pa.RecordBatch, window: int
) -> Iterator[tuple[int, list[bytes], np.ndarray, list[tuple]]]:
    """Yield each document's id, words, window coverage mask and window ranges."""
    for doc_id, text, ranges in _rows(batch):
        words = text.split()
        yield doc_id, words, _coverage_mask(ranges, len(words) - window + 1), ranges


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes, list[tuple]]]:
    """Yield each document's id, text and window ranges, converting column-wise for speed."""
    ids, texts, range_lists = batch.columns
    fields = (
        field.fill_null(0).to_numpy().tolist()
        for field in range_lists.flatten().flatten()
    )
    ranges = zip(*fields, strict=True)
    counts = range_lists.value_lengths().fill_null(0)
    for doc_id, text, count in zip(
        ids.to_pylist(), texts, counts.to_pylist(), strict=True
    ):
        yield doc_id, text.as_py(), list(islice(ranges, count))


def _coverage_mask(ranges: list[tuple], size: int, reach: int = 0) -> np.ndarray:
    mask = np.zeros(max(size, 0), bool)
    for start, stop, *_ in ranges:
        mask[start : stop + reach] = True
    return mask


def _find_true_runs(mask: np.ndarray) -> list[tuple[int, int]]:
    """Return (start, stop) for each maximal run of true values in `mask`."""
    return [match.span() for match in _TRUE_RUN_PATTERN.finditer(mask.tobytes())]


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
