"""Integration tests for the pipeline and production-configured operators on the sample corpus."""

import math
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from docklens.llm import queries
from docklens.llm.shingles import Similarity
from docklens.sources.scratch import materialize
from docklens.specs import render_sql_spec
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import (
    collect_multiset,
    documents,
    mutate_text,
    edge_case_rows,
    generate_text,
)
from tests.llm.test_jaccard_join import reference_jaccard_components
from tests.llm.test_packing import assert_gapless


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicate_groups,
        queries.near_duplicate_groups,
        queries.repeated_passage_removal,
    ],
)
def test_query_matches_sql_spec(spark, sample_dir, query):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").to_view("documents")
        expected = conn.sql(render_sql_spec(query.__name__)).to_arrow_table()
    actual = query(spark, sample_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(rows(actual), rows(expected))


def test_both_quality_filters_agree_with_labels(spark, large_dir):
    labels_df = queries.read_table(spark, large_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion = collect_multiset(held_out_df, "quality", "predicted")
    assert (
        confusion[1, 0] < 0.005 * confusion[1, 1]
        and confusion[0, 1] < 0.05 * confusion[0, 0]
    )

    rule_results_df = queries.quality_rule_verdicts(spark, large_dir).filter(
        "NOT base_failed"
    )
    confusion = collect_multiset(
        rule_results_df.join(labels_df, "doc_id"), "quality", "kept"
    )
    assert (
        confusion[1, 0] < 0.005 * confusion[1, 1]
        and confusion[0, 1] < 0.05 * confusion[0, 0]
    )


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    stage_dfs = [queries.read_table(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed, packed = (
        df.collect() for df in stage_dfs
    )
    assert (
        set(mixed) < set(near_deduped) < set(exact_deduped) < set(filtered) < set(raw)
    )

    first_by_text = {
        re.sub(r"[\x20\x09-\x0D]+", " ", row.text): row
        for row in sorted(filtered, reverse=True)
    }
    assert sorted(exact_deduped) == sorted(first_by_text.values())
    components = reference_jaccard_components(
        [(row.doc_id, row.text) for row in exact_deduped], Similarity(5, 80)
    )
    assert sorted(row.doc_id for row in near_deduped) == sorted(
        {min_id for _, _, min_id, _ in components}
    )

    packed_doc_counts = Counter(row.doc_id for row in packed if not row.piece)
    assert (
        packed_doc_counts == Counter(row.doc_id for row in mixed)
        and max(packed_doc_counts.values()) > 1
    )
    assert_gapless(packed, 4096)
    min_sequences = math.ceil(sum(row.length for row in packed) / 4096)
    assert len({row.sequence_id for row in packed}) <= min_sequences + 1


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, is_empty):
    input_rows = (
        []
        if is_empty
        else [*edge_case_rows(), (12, mutate_text(generate_text(4, 80), 1, 1))]
    )
    documents(spark, input_rows).withColumn(
        "source", F.lit(None).cast("string")
    ).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.createDataFrame([(None, None)], "doc_id long, quality int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    expected_ids = [] if is_empty else [-11, 1, 3, 4, 7, 8, 9, 10, 12, 2**62]
    assert (
        sorted(row.doc_id for row in packed_df.filter("piece = 0").collect())
        == expected_ids
    )
