"""Test that a collection binds to the encoder of its first successful load and rejects others."""

import pytest

from foliovec.media.encoders import PatchEncoder
from foliovec.media.toolkit import Toolkit
from foliovec.operators import adoption
from foliovec.operators.ingest import get_responses_table, ingest
from foliovec.storage.collections import CollectionStore
from tests.files import pdf, random_image
from tests.helpers import at, make_df, values


def test_ingest_binds_encoder_only_to_collections_with_an_accepted_upload(spark, store):
    def make_uploads(*specs):
        rows = [
            (n, at(0), name, "pdf", "a.pdf", None, None, data)
            for n, name, data in specs
        ]
        return make_df(spark, "uploads", rows)

    valid_pdf = pdf([random_image(0)])
    other_toolkit = Toolkit(encoder=PatchEncoder(side=8))
    store.create(
        make_df(spark, "vector_collections", [(name, 128, "COSINE") for name in "abc"])
    )
    ingest(store, make_uploads((1, "a", valid_pdf), (2, "b", valid_pdf[:-20])))
    ingest(
        CollectionStore(spark, store.root),
        make_uploads((3, "a", valid_pdf), (4, "b", valid_pdf)),
        other_toolkit,
    )
    expected_encoders = [
        ("a", "patches-16-4-128"),
        ("b", "patches-8-4-128"),
        ("c", None),
    ]
    assert values(store.settings(), "collection_name", "encoder") == expected_encoders
    assert values(store.points(), "source_id") == [1, 4]
    (rejection_reason,) = values(
        get_responses_table(store).read().filter("upload_id = 3"), "cause"
    )
    assert rejection_reason == "expected encoder: patches-16-4-128, got patches-8-4-128"


def test_other_encoders_are_rejected_after_interrupted_first_load(
    spark, store, monkeypatch
):
    runs = enumerate([("broken", None), ("first", [[1.0]]), ("First", [[1.0]])])
    rows = [
        (n, 1, 1, "d", "f", "pdf", encoder, "cpu", at(0), tokens)
        for n, (encoder, tokens) in runs
    ]
    pages = make_df(spark, "page_matrices", rows)
    assert adoption.load_run(store, "main", pages, 0, size=1) == "bad_run"
    assert store.require("main", 1) is None
    monkeypatch.setattr(store, "commit", lambda **kwargs: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        adoption.load_run(store, "main", pages, 1, size=1)

    reopened = CollectionStore(spark, store.root)
    assert adoption.load_run(reopened, "main", pages, 2, size=1) == "wrong_encoder"
    assert adoption.load_run(reopened, "main", pages, 1, size=1) == "stored"
    assert values(store.points(), "source_id") == [1]
    rejected = adoption.run_verdicts(store).read().filter("run_id = 2")
    assert values(rejected, "encoder_before", "offered_encoder") == [("first", "First")]
