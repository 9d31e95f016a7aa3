"""Score document quality with a byte-level convolutional network trained on labelled data.

The network's only input is the raw text bytes. It is trained on a bounded sample, and its
130 KB of weights are serialized with each task, so scoring is one pass without a shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliovec.llm import byte_cnn
from foliovec.llm.byte_cnn import CHUNK_BYTES, STEP_CHUNKS, STEP_TEXTS, ByteConvNet
from foliovec.llm.corpus import byte_buffer, text_bytes
from foliovec.storage.workspace import materialize


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_docs: int = 8192, steps: int = 800
) -> ByteConvNet:
    """Train a classifier on `docs` (`doc_id`, `text`) with binary `labels` (`doc_id`, `label`).

    The training sample is the `sample_docs` labelled documents with the lowest id hashes.
    Executors sample mini-batches from all chunks of those texts, regardless of length, so the data
    collected to the driver depends only on `steps`: at most 59 MB by default. Sampling is
    independent of partitioning, so the same rows always produce the same model.

    Labels that are null, not 0 or 1, or have no matching document are ignored. Multiple labels for
    a document are averaged, and duplicate documents count once. With no training data, such as
    when either table is empty, all scores are 0.5.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).filter(
        "label IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        sample_docs
    )
    sampled_labels = materialize(sampled_labels, "labelled")
    num_draws = -(-steps * STEP_TEXTS // max(sampled_labels.count(), 1))

    @F.arrow_udf("struct<symbols: binary, picks: array<bigint>>")
    def sample_mini_batches(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        rows = []
        for text, seed in zip(texts, seeds.to_pylist(), strict=True):
            chunks, indices = byte_cnn.sample_chunks(text.as_py(), num_draws, abs(seed))
            rows.append({"symbols": chunks.tobytes(), "picks": indices.ravel()})
        return pa.array(
            rows, pa.struct({"symbols": pa.binary(), "picks": pa.list_(pa.int64())})
        )

    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("drawn", sample_mini_batches(text_bytes(), F.xxhash64("doc_id")))
        .groupBy("doc_id", "label")
        .agg(F.min("drawn").alias("drawn"))
        .select("doc_id", "label", "drawn.*")
        .toArrow()
    )
    chunks, offsets = byte_buffer(sample["symbols"].combine_chunks())
    indices = (
        pc.list_flatten(sample["picks"])
        .to_numpy()
        .reshape(len(sample), num_draws, STEP_CHUNKS)
    )
    indices = indices + offsets[:-1, None, None] // (2 * CHUNK_BYTES)
    doc_order = pc.sort_indices(sample["doc_id"]).to_numpy()
    return byte_cnn.train(
        chunks.view(np.int16).reshape(-1, CHUNK_BYTES),
        indices[doc_order].reshape(-1, STEP_CHUNKS),
        sample["label"].to_numpy()[doc_order].repeat(num_draws),
        steps,
    )


def quality_score(model: ByteConvNet, text: Column | str = "text") -> Column:
    """Return a column with the predicted probability that the text has label 1.

    Null is scored as an empty string, which is one chunk of padding. Long texts are processed in
    chunks without truncation. The score is deterministic and depends only on the text.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(*byte_buffer(texts)).round(9))

    return score(text_bytes(text))
