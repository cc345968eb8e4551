"""Test the built-in corpus queries and the pipeline on generated tables."""

import inspect

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from marginwise.llm import queries, sql
from marginwise.session import materialize_table
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, prose, split_words
from tests.physical_plans import every_plan_checked

QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
]
SQL_STATEMENTS = {
    queries.exact_copies: sql.EXACT_DUPLICATES_SQL,
    queries.url_verdicts: sql.URL_FILTER_SQL,
}


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_one_row_per_input_row_with_scalable_plans(
    spark, data_root, query
):
    sf_dir = f"{data_root}/sf0.001"
    with every_plan_checked():
        result = query(spark, sf_dir)
        actual = result.collect()
    key = result.columns[0]
    input_df = queries.read_table(
        spark, sf_dir, {"doc_id": "documents", "page_id": "pages"}[key]
    )
    assert_rows_equal([row[:1] for row in actual], input_df.select(key))
    if query in SQL_STATEMENTS:
        assert_matches_sql(result, SQL_STATEMENTS[query], sf_dir)


def write_corpus(spark, output_dir, rows):
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{output_dir}/documents.parquet")
    spark.sql("VALUES (4, 1) AS labels(doc_id, quality)").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return queries.read_table(spark, str(output_dir), "documents")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # Synthetic menu text that passes the base quality thresholds.
    boilerplate = " | ".join(split_words(prose(10)))
    docs = write_corpus(
        spark,
        tmp_path,
        [*EDGE_CASE_DOCUMENTS, (10, boilerplate, "a"), (11, prose(4), "a")],
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_table(stage(spark, docs, str(tmp_path)))
        stage_outputs.append(docs.collect())

    filtered, exact_deduped, near_deduped, mixed, encoded = stage_outputs
    assert_rows_equal(
        [row[:1] for row in filtered], zip([None, None, 4, 5, 5, 5, 6, 7, 11])
    )
    assert_rows_equal([row[:1] for row in exact_deduped], zip([None, 4, 5, 6, 7, 11]))
    assert_rows_equal([row[:1] for row in near_deduped], zip([None, 4, 5, 6, 11]))
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert_rows_equal([row[:1] for row in encoded], [row[:1] for row in mixed])
    assert all(row.parity and row.round_trip for row in encoded)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns[:2] == ["doc_id", "ids"] and result.isEmpty()
