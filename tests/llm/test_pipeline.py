"""Test that each pipeline stage applies its filter or transformation and leaves clean documents unchanged."""

import pytest

import corpus_pipeline
from barforge.llm import queries
from barforge.runtime import materialize
from tests.llm.corpus import collect_by_id


def test_each_stage_processes_previous_stage_output(spark, docs, corpus_dir):
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    raw, identified, deduplicated, clean, redacted = (
        collect_by_id(df, "text") for df in stage_dfs[:-1]
    )

    assert (
        {9000, 9001, 9002, 9005}
        <= raw.keys() - identified.keys()
        <= set(range(9000, 9100))
    )
    groups = collect_by_id(queries.simhash_groups(spark, corpus_dir), "component_id")
    assert (
        deduplicated.keys()
        == {doc_id for doc_id in identified if groups[doc_id] == doc_id}
        != identified.keys()
    )
    contaminated = collect_by_id(
        queries.benchmark_overlap(spark, corpus_dir), "contaminated"
    )
    assert (
        clean.keys()
        == {doc_id for doc_id in deduplicated if not contaminated[doc_id]}
        != deduplicated.keys()
    )
    spans = collect_by_id(queries.secret_spans(spark, corpus_dir), "spans")
    changed_ids = {doc_id for doc_id in clean if redacted[doc_id] != raw[doc_id]}
    assert changed_ids and changed_ids == {doc_id for doc_id in clean if spans[doc_id]}
    assert (
        collect_by_id(stage_dfs[-1], "piece").keys() == redacted.keys() == clean.keys()
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.identify_language, [None, 1, 1]),
        (corpus_pipeline.deduplicate, [None, 1, 2]),
        (corpus_pipeline.decontaminate, [None, 1, 1, 2, 3]),
        (corpus_pipeline.remove_secrets, [None, 1, 1, 2, 3]),
        (corpus_pipeline.pack, [None, 1, 1, 2, 3]),
    ],
)
def test_each_stage_handles_nulls_and_duplicate_rows(spark, corpus_dir, stage, kept):
    rows = [
        *[(1, "twice over", "en", "a", 10)] * 2,
        (None, "no id", "en", "a", 5),
        (2, None, None, None, None),
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    result = stage(
        spark, spark.createDataFrame([*rows, (3, "", "en", "a", 0)], schema), corpus_dir
    )
    assert [row.doc_id for row in result.orderBy("doc_id").collect()] == kept


def test_empty_corpus_produces_no_sequences(spark, corpus_dir, tmp_path):
    for name in ("documents", "benchmark"):
        queries.read_table(spark, corpus_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
