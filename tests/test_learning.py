"""Tests comparing fitted models with NumPy reference solutions."""

import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from foliovec.learning.calibration import Calibration, calibrate
from foliovec.learning.codebooks import Codebooks, cluster_pages
from foliovec.learning.linear import LinearMap, principal_components
from foliovec.learning.migration import align_encoders
from tests.brute_force import normalized_mean_token, l2_normalize
from tests.helpers import at, index_by_key, make_df, load, collect_rows, values

EXAMPLES_SCHEMA = "relevant boolean, token_score double, pooled_score double"


def load_main_vectors(data_dir):
    """Return the sorted ids and unit vectors of the valid points in the main collection."""
    main_points = (
        p for p in load(data_dir, "points") if p["collection_name"] == "pages_main"
    )
    vectors = {
        point["point_id"]: normalized_mean_token([point["vector"]])
        for point in main_points
    }
    ids = sorted(point_id for point_id, vector in vectors.items() if vector is not None)
    return ids, np.array([vectors[point_id] for point_id in ids])


def assigned_centroids(vectors, labels):
    centroids = {label: vectors[labels == label].mean(axis=0) for label in set(labels)}
    return np.array([centroids[label] for label in labels])


def squared_distances(vectors, centroids):
    return np.square(vectors[:, None] - centroids).sum(axis=2)


@pytest.mark.parametrize("relevant", [True, False])
def test_single_class_calibration_predicts_zero_or_one(spark, tmp_path, relevant):
    examples_df = make_df(
        spark, EXAMPLES_SCHEMA, [(relevant, 0.1, 0.9), (relevant, -3.0, 0.0)]
    )
    calibrate(examples_df).save(spark, str(tmp_path / "model"))
    probability = Calibration.load(spark, str(tmp_path / "model")).probability()
    assert (
        values(examples_df.withColumn("p", probability), "p") == [float(relevant)] * 2
    )


def test_saved_centroids_assign_new_pages_to_clusters(spark, tmp_path):
    vectors = [[1.0, 0.0], [2.0, 0.0], [0.0, 1.0]]
    points_df = make_df(
        spark, "points", [("main", str(n), v) for n, v in enumerate(vectors)]
    )
    assignments = index_by_key(
        cluster_pages(points_df, str(tmp_path), size=2), "point_id"
    )
    assert [row["squared_distance"] for row in assignments.values()] == [0, 0, 0]
    model = Codebooks.load(spark, str(tmp_path / "model"))
    encoded_df = model.encode(make_df(spark, "vector array<float>", [([0.1, 5.0],)]))
    assert values(encoded_df, "codes") == [[assignments["2"]["cluster_id"]]]


@pytest.mark.parametrize(
    "vectors", [[], [[1.0, 2.0]], [[1.0, 3.0], [3.0, 9.0], [0.5, 1.5]]]
)
def test_zero_variance_vectors_have_no_principal_components(spark, vectors):
    points_df = make_df(spark, "vector array<float>", [(vector,) for vector in vectors])
    assert principal_components(points_df, 2, size=2)[1].isEmpty()


def test_ridge_fit_completes_as_first_job_in_new_process():
    script = """
from foliovec.learning.linear import ridge_map
from foliovec.session import build_session

spark = build_session("local[1]", {"spark.ui.enabled": "false"})
ridge_map(spark.sql("SELECT array_repeat(1D, 128) AS x, array_repeat(2D, 128) AS y"), "x", "y", 0.1)
"""
    repo_root = Path(__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", script], cwd=repo_root, check=True, timeout=240
    )


def test_encoder_alignment_generalizes_to_held_out_pages(spark, tmp_path):
    rng = np.random.default_rng(0)
    old_vectors = rng.normal(size=(300, 8))
    rotation = np.linalg.qr(rng.normal(size=(8, 8)))[0]
    pages = [
        (run, page_number, 1, "doc", "a.pdf", "pdf", encoder, "cpu", at(0), [vector])
        for run, (encoder, vectors) in enumerate(
            [("old", old_vectors), ("new", old_vectors[:200] @ rotation)]
        )
        for page_number, vector in enumerate(vectors.tolist())
    ]
    align_encoders(
        make_df(spark, "page_matrices", pages), "old", "new", str(tmp_path), size=8
    )
    aligned = index_by_key(spark.read.parquet(str(tmp_path / "vectors")), "page_number")
    assert len(aligned) == 300
    assert all(
        l2_normalize(old_vectors[n] @ rotation) @ aligned[n]["vector"] > 0.99
        for n in range(200, 300)
    )
    assert np.allclose(
        LinearMap.load(spark, str(tmp_path / "model")).weights, rotation, atol=0.01
    )


def test_clusters_missing_from_sample_are_seeded_from_full_dataset(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("foliovec.learning.codebooks._SAMPLE_SIZE", 3)
    vectors = [[1.0, 0.0, 0.0]] * 300 + [[0.0, 1.0, 0.0], [0.0, 0.0, 1.0]]
    points_df = make_df(
        spark, "points", [("main", f"{n}", vector) for n, vector in enumerate(vectors)]
    )
    assignments = collect_rows(
        cluster_pages(points_df, str(tmp_path / "settled"), clusters=4, size=3)
    )
    assert len(set(values(assignments, "cluster_id"))) == 3
    assert max(values(assignments, "squared_distance")) < 1e-12
    monkeypatch.setattr("foliovec.learning.codebooks._MOST_PASSES", 1)
    with pytest.raises(ArithmeticError, match="not settled"):
        cluster_pages(points_df, str(tmp_path / "unsettled"), clusters=4, size=3)
