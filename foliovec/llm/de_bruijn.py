"""Weighted de Bruijn graph of a corpus, used to derive the count of any short phrase.

Only the longest n-grams are counted from the text. Each is an edge from its (n-1)-word prefix node
to its (n-1)-word suffix node. Every occurrence of a node either continues along an outgoing edge
or ends a segment, so a node's count is its outflow plus an end-of-segment correction. The nodes
are in turn the edges of the next lower-order graph, down to the empty phrase, whose count is the
total number of words.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliovec.llm.corpus import split_by_size, text_bytes
from foliovec.llm.gram_blocks import BLOCK_SCHEMA, Grams, extract_ngrams
from foliovec.scaling.sizes import limit
from foliovec.storage.workspace import materialize

# Delimiters that split a text into segments; phrases never span a segment boundary.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_TEXT_BYTES_PER_BATCH = 3 << 19
# Aggregating a bucket takes a few times its serialized size in memory.
_BUCKETS_PER_TILE = 4


class DeBruijnGraph(NamedTuple):
    """The subgraph that meets a minimum count, with its unary paths compacted.

    `paths` (`lang`, `words`, `count`) holds the maximal edge chains that every occurrence
    traverses in full. All edges and inner nodes of a path share its count, so a fixed expression
    of any length takes one row. `junctions` has the same schema and holds the remaining nodes and
    all shorter phrases.
    """

    edge_words: int
    paths: DataFrame
    junctions: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, edge_words: int, min_count: int) -> "DeBruijnGraph":
        """Build the graph of `docs` (non-null `lang`, `text`), pruning counts below `min_count`.

        Infrequent edges contribute to all flows before they are pruned. The edges of a unary path
        have equal weights, so pruning before or after compaction produces the same paths.
        """
        if edge_words < 2:
            raise ValueError("An edge has two words at least")
        counts = materialize(_compute_flows(docs, edge_words, min_count), "flows")
        edges, nodes = (
            counts.filter(F.size("words") == edge_words - offset) for offset in (0, 1)
        )
        nodes = materialize(_mark_unary_nodes(nodes, edges, edge_words), "nodes")
        is_unary = F.isnotnull("before") & F.isnotnull("after")
        paths = materialize(_compact_paths(edges, nodes.filter(is_unary)), "paths")
        totals = counts.filter("size(words) = 0").groupBy("lang", "words")
        totals = totals.agg(F.sum("count").alias("count")).filter(
            F.col("count") >= min_count
        )
        lower_order = counts.filter(F.size("words").between(1, edge_words - 2)).union(
            totals
        )
        return cls(
            edge_words,
            paths,
            nodes.filter(~is_unary).select(counts.columns).union(lower_order),
        )

    def phrases(self) -> DataFrame:
        """Return counts of retained phrases of up to `edge_words` words, including the empty one."""
        length = self.edge_words
        exploded = self.paths.withColumn(
            "at", F.expr(f"explode(sequence({length}, size(words)))")
        )
        edges = exploded.withColumn(
            "words", F.slice("words", F.col("at") - length + 1, length)
        )
        inner_nodes = edges.filter(F.col("at") > length)
        inner_nodes = inner_nodes.withColumn("words", F.slice("words", 1, length - 1))
        return edges.union(inner_nodes).drop("at").unionByName(self.junctions)


def _compute_flows(docs: DataFrame, edge_words: int, min_count: int) -> DataFrame:
    """Aggregate the edges, then roll their weights up to successively shorter prefixes.

    A segment end is modeled as an edge to the empty word, so the outflow includes its correction.
    Each step pre-aggregates within the task and then hash-partitions on the full n-gram. This
    avoids skew: a high-degree node receives one partial flow per bucket rather than all its edges.
    The empty phrase is returned as partial flows, which the caller must sum.
    """
    texts = docs.select(F.url_encode("lang").alias("lang"), text_bytes().alias("text"))
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bytes = limit(docs.sparkSession, "tileBytes") // _BUCKETS_PER_TILE
    min_buckets = docs.sparkSession.sparkContext.defaultParallelism
    num_buckets = [
        min_buckets + length * total_bytes // bucket_bytes
        for length in range(edge_words + 1)
    ]

    def extract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for chunk in split_by_size(batch, sizes, _TEXT_BYTES_PER_BATCH):
                for edges in extract_ngrams(
                    chunk["lang"], chunk["text"], edge_words, SEGMENT_DELIMITERS
                ):
                    yield edges.dealt(num_buckets[edge_words])

    blocks = texts.mapInArrow(extract_edges, BLOCK_SCHEMA)
    for length in range(edge_words, 0, -1):
        blocks = _aggregate_grams(blocks, length, num_buckets[length - 1], min_count)
    tokens = F.split(F.col("gram").cast("string"), " ")
    return blocks.mapInArrow(_unpack_blocks, "gram binary, count bigint").select(
        F.url_decode(tokens[0]).alias("lang"),
        F.slice(tokens, 2, F.size(tokens) - 2).alias("words"),
        "count",
    )


def _aggregate_grams(
    blocks: DataFrame, length: int, next_num_buckets: int, min_count: int
) -> DataFrame:
    """Finalize the counts of `length`-word n-grams and hash-partition their prefix counts.

    Finalized blocks pass through, spread evenly over the next step's smaller set of buckets.
    """

    def aggregate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch, finalized = next(batches), []

        def iter_partial_counts() -> Iterator[Grams]:
            for batch in itertools.chain([first_batch], batches):
                finalized.append(batch.filter(pc.greater(batch["length"], length)))
                yield Grams.of_blocks(batch, length)

        grams = Grams.total(iter_partial_counts())
        frequent = grams.frequent(min_count)
        yield from finalized
        yield frequent.packed(
            np.full(len(frequent.texts), first_batch["bucket"][0].as_py())
        )
        yield grams.without_last_word().dealt(next_num_buckets)

    aggregated = blocks.groupBy("bucket").applyInArrow(aggregate_bucket, BLOCK_SCHEMA)
    return aggregated.withColumn("bucket", F.col("bucket") % next_num_buckets)


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for length in pc.unique(batch["length"]).to_pylist():
            grams = Grams.of_blocks(batch, length)
            yield pa.record_batch(
                {"gram": grams.texts.cast(pa.binary()), "count": grams.weights}
            )


def _mark_unary_nodes(nodes: DataFrame, edges: DataFrame, edge_words: int) -> DataFrame:
    """Add each node's `before` and `after` word, each null unless one edge carries all its flow."""
    outgoing = edges.withColumns(
        {
            "words": F.slice("words", 1, edge_words - 1),
            "after": F.element_at("words", -1),
        }
    )
    incoming = edges.withColumns(
        {
            "words": F.slice("words", 2, edge_words - 1),
            "before": F.element_at("words", 1),
        }
    )
    return (
        nodes.withColumn("is_node", F.lit(True))
        .unionByName(outgoing, allowMissingColumns=True)
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy("lang", "words", "count")
        .agg(*(F.max(name).alias(name) for name in ("is_node", "before", "after")))
        .filter("is_node")
        .drop("is_node")
    )


def _compact_paths(edges: DataFrame, unary_nodes: DataFrame) -> DataFrame:
    """Merge edges into paths at `unary_nodes`. Paths are acyclic and at most one segment long.

    Uses pointer jumping: each edge's `back` pointer doubles its distance until it reaches the
    first edge of the path.
    """
    links = unary_nodes.select(
        "lang",
        F.array_append("words", F.col("after")).alias("words"),
        F.array_prepend("words", F.col("before")).alias("back"),
        F.lit(1).alias("steps"),
    )
    head_edges = edges.join(links, ["lang", "words"], "left_anti")
    distance = 1
    while not links.filter(F.col("steps") == distance).isEmpty():
        predecessors = links.toDF("lang", "back", "further", "more")
        next_links = links.join(predecessors, ["lang", "back"], "left").selectExpr(
            "lang",
            "words",
            "nvl(further, back) AS back",
            "steps + nvl(more, 0) AS steps",
        )
        links = materialize(next_links, "links")
        distance = 2 * distance
    sorted_words = F.array_sort(
        F.collect_list(F.expr("struct(steps, element_at(words, -1) AS word)"))
    )
    tails = links.groupBy("lang", F.col("back").alias("words")).agg(
        sorted_words["word"].alias("tail")
    )
    path_words = F.coalesce(F.concat("words", "tail"), "words")
    return (
        head_edges.join(tails, ["lang", "words"], "left")
        .withColumn("words", path_words)
        .drop("tail")
    )
