from zlib import crc32

import numpy as np
import pytest

from foliovec.llm import byte_cnn, queries
from foliovec.llm.byte_cnn import CHUNK_BYTES, ByteConvNet
from foliovec.llm.quality import fit_quality_model, quality_score
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


def test_chunks_overlap_and_cover_every_byte():
    offsets = np.cumsum([0, 0, 1, 255, 256, 257, 480, 481, 100_000])
    text_indices, starts = byte_cnn.chunk_starts(offsets)
    for text_index in range(len(offsets) - 1):
        chunk_starts = starts[text_indices == text_index]
        assert (
            chunk_starts[0] == offsets[text_index]
            and chunk_starts[-1] + CHUNK_BYTES >= offsets[text_index + 1]
        )
        assert (np.diff(chunk_starts) < CHUNK_BYTES).all()


def test_scores_match_reference_forward_pass():
    rng = np.random.default_rng(1)
    shapes = (
        weights.shape for weights in byte_cnn.train(*[np.empty(0, int)] * 3, steps=0)
    )
    model = ByteConvNet(*(rng.normal(0, 0.3, shape) for shape in shapes))
    texts = [rng.integers(256, size=size).tolist() for size in (0, 9, 256, 300, 1000)]

    def compute_logit(chunk):
        padded = chunk + [256] * (256 - len(chunk))
        activations = [
            sum(model.filters[k, padded[pos + k]] for k in range(4))
            for pos in range(253)
        ]
        hidden = np.tanh(
            np.max(activations, axis=0) @ model.hidden_weights + model.hidden_bias
        )
        return hidden @ model.vote_weights + model.vote_bias[0]

    def compute_probability(text):
        last_start = max(len(text) - 256, 0)
        logit = np.mean(
            [
                compute_logit(text[start : start + 256])
                for start in [*range(0, last_start, 224), last_start]
            ]
        )
        return 1 / (1 + np.exp(-logit))

    actual = model.probabilities(
        np.array(sum(texts, [])), np.cumsum([0, *map(len, texts)])
    )
    assert actual == pytest.approx(list(map(compute_probability, texts)))


def test_learns_localized_signal_in_long_texts(spark):
    def make_text(doc_id):
        # Replace the span from 3% to 11% of every other text with synthetic noise.
        clean_text = random_text(doc_id, 3000)[:16_000]
        return (
            clean_text
            if doc_id % 2
            else clean_text[:480] + "#~" * 640 + clean_text[1760:]
        )

    docs_df = spark.createDataFrame(
        [(doc_id, make_text(doc_id)) for doc_id in range(140)], DOCS_SCHEMA
    )
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(100)], LABELS_SCHEMA
    )
    score_col = quality_score(fit_quality_model(docs_df, labels_df, steps=150))
    held_out_scores = (
        docs_df.filter("doc_id >= 100").select("doc_id", score_col).collect()
    )
    assert max(s for n, s in held_out_scores if n % 2 == 0) < min(
        s for n, s in held_out_scores if n % 2
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = (
        weights.shape for weights in byte_cnn.train(*[np.empty(0, int)] * 3, steps=0)
    )
    model = ByteConvNet(*(rng.normal(0, 0.1, shape) for shape in shapes))
    data = rng.integers(256, size=3 * CHUNK_BYTES)
    labels = np.array([0, 1, 1])

    def compute_loss(candidate):
        probabilities = candidate.probabilities(data, np.arange(4) * CHUNK_BYTES)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in (
        model.gradients(data.reshape(3, 1, -1), labels)._asdict().items()
    ):
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed = model._replace(**{name: getattr(model, name) + delta})
        assert compute_loss(perturbed) - compute_loss(model) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_held_out_accuracy_on_both_classes(spark, sample_dir):
    scored_by_id = {
        row.doc_id: row for row in queries.score_quality(spark, sample_dir).collect()
    }
    assert scored_by_id.keys() == {
        doc["doc_id"] for doc in table(sample_dir, "documents")
    }
    for doc_id, held_out, score, predicted in scored_by_id.values():
        assert held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    held_out_labels = [
        label
        for label in table(sample_dir, "labels")
        if scored_by_id[label["doc_id"]].held_out
    ]
    for quality in (0, 1):
        predictions = [
            scored_by_id[row["doc_id"]].predicted
            for row in held_out_labels
            if row["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.8 * len(predictions)


def test_scores_full_text_and_handles_edge_case_rows(spark):
    # Synthetic low-quality text: prose with "##" between words.
    make_clean, make_noisy = (lambda n: random_text(n, 80)), (
        lambda n: random_text(n, 80).replace(" ", "## ")
    )
    rows = [(n, (make_clean if n % 2 else make_noisy)(n)) for n in range(60)]
    label_rows = [(n, n % 2) for n in range(60)] + [
        (1, 1),
        (60, None),
        (61, 7),
        (999, 0),
        (None, 1),
    ]
    rows += [rows[0], (60, None)]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "label", "symbols"
    )
    labels_df = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    model = fit_quality_model(docs_df, labels_df, sample_docs=40, steps=100)
    refitted_model = fit_quality_model(
        docs_df.repartition(3), labels_df, sample_docs=40, steps=100
    )
    assert all(map(np.array_equal, model, refitted_model))

    texts = [
        make_clean(100) + make_noisy(101) * 3000,
        make_noisy(102) + make_clean(103) * 3000,
        *EDGE_CASE_TEXTS,
    ]
    scored_rows = (
        spark.createDataFrame(enumerate(texts), DOCS_SCHEMA)
        .select(quality_score(model))
        .collect()
    )
    mostly_noisy_score, mostly_clean_score, null_score, empty_score, *other_scores = (
        score for (score,) in scored_rows
    )
    assert mostly_noisy_score < 0.5 < mostly_clean_score
    assert null_score == empty_score and all(
        0 <= score <= 1 for score in (empty_score, *other_scores)
    )


def test_empty_tables(spark):
    docs_df = spark.createDataFrame([], DOCS_SCHEMA)
    model = fit_quality_model(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert docs_df.select(quality_score(model)).collect() == []
    assert spark.sql("SELECT 'any' AS text").select(quality_score(model)).first() == (
        0.5,
    )
