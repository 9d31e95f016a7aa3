from collections import Counter
from functools import partial
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from foliovec.llm import mixing, queries
from foliovec.llm.corpus import TABLES
from foliovec.storage.workspace import materialize
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    components,
    random_text,
    simhash,
    table,
    with_conflicting_columns,
    split_words,
)


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, monkeypatch):
    stage_inputs = []

    def record_input_and_run(stage, spark, docs_df, data_dir):
        stage_inputs.append(docs_df.collect())
        return stage(spark, docs_df, data_dir)

    stages = [
        (name, partial(record_input_and_run, stage))
        for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    token_rows = corpus_pipeline.run(spark, sample_dir).collect()
    raw, filtered, exact_deduped, near_deduped, mixed = stage_inputs

    assert (
        set(mixed) <= set(near_deduped) < set(exact_deduped) < set(filtered) < set(raw)
    )
    retained_ids = {row.doc_id for row in filtered}
    is_correct = [
        (label["doc_id"] in retained_ids) == label["quality"]
        for label in table(sample_dir, "labels")
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)
    assert sorted(exact_deduped) == sorted(
        {row.text: row for row in sorted(filtered)}.values()
    )
    fingerprints = {row.doc_id: simhash(row.text) for row in exact_deduped}
    component_ids = components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    assert sorted(row.doc_id for row in near_deduped) == sorted(
        set(component_ids.values())
    )
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert (
        1.45 < words_after / words_before < 1.55 and max(Counter(mixed).values()) == 2
    )
    deduped_df = spark.createDataFrame(near_deduped, TABLES["documents"])
    ordered_rows = corpus_pipeline.mix_sources(spark, deduped_df, sample_dir).collect()
    assert Counter(ordered_rows) == Counter(mixed)
    assert sorted((row.step, row.doc_id, row.decoded_sha256) for row in token_rows) == [
        (step, row.doc_id, sha256(row.text.encode()).hexdigest())
        for step, row in enumerate(ordered_rows)
    ]


def test_token_rows_preserve_training_order_regardless_of_partitioning(spark):
    sizes = [20_000, 20_000, *range(1, 60)]
    rows = [
        (n, random_text(n, size), "en", f"source {n % 2}", None)
        for n, size in enumerate(sizes)
    ]
    docs_df = spark.createDataFrame(rows, TABLES["documents"])
    curriculum_df = queries.build_curriculum(
        corpus_pipeline._with_document_key(docs_df)
    )
    expected_order = (
        mixing.training_order(curriculum_df).select("step", "doc_id.id").collect()
    )
    assert sorted(step for step, _ in expected_order) == list(
        range(len(expected_order))
    )
    for num_partitions in (1, 5):
        mixed_df = corpus_pipeline.mix_sources(
            spark, docs_df.repartition(num_partitions), ""
        )
        tokens_df = corpus_pipeline.tokenize(spark, materialize(mixed_df, "mixed"), "")
        assert sorted(tokens_df.select("step", "doc_id").collect()) == sorted(
            expected_order
        )


def test_stages_handle_edge_case_rows_extra_columns_and_empty_tables(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 30_000),
        random_text(1, 30_000).upper(),
        random_text(2, 50),
    ]
    rows = [(n, text, None, None, None) for n, text in enumerate(texts)]
    rows += [
        rows[-1],
        (None, random_text(3, 50), "en", None, 0),
        (None, random_text(4, 50), "en", None, 0),
    ]
    docs_df = spark.createDataFrame(rows, TABLES["documents"])
    docs_df = with_conflicting_columns(docs_df, "id", "row", "step", "ids")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pa.table({"doc_id": pa.array([], pa.int64())}), tmp_path / "labels.parquet"
    )

    stage_id_counts = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns[-4:] == ["id", "row", "step", "ids"]
        assert stage(spark, docs_df.limit(0), str(tmp_path)).collect() == []
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), "stage")
        stage_id_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    assert stage_id_counts[0] == Counter(row[0] for row in rows)
    assert stage_id_counts[1] == Counter([*range(1, 11), None, None])
    assert stage_id_counts[2] == Counter([1, 3, 4, 5, 6, 7, 8, 10, None, None])
    assert (
        stage_id_counts[3].keys() == stage_id_counts[2].keys() - {1}
        and stage_id_counts[4] == stage_id_counts[3]
    )
