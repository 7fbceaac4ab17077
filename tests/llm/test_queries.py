"""Test the corpus queries on the sample tables against DuckDB or held-out labels."""

import duckdb
import pyarrow.parquet as pq
import pytest

from tallymart.expected import expected_sql
from tallymart.llm import queries
from tests.llm.corpora import sort_rows

TABLES = ("documents", "embeddings", "labels", "benchmark")


def read_sample_table(spark, data_dir, name):
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@pytest.mark.parametrize(
    "name",
    ["nearest_embeddings", "repeated_passages_removed", "near_duplicate_classes"],
)
def test_query_matches_reference_sql(spark, medium_dir, side_by_side, name):
    def round_and_sort(rows):
        return sort_rows(
            [round(x, 12) if isinstance(x, float) else x for x in row] for row in rows
        )

    def check(name):
        connection = duckdb.connect()
        for table in TABLES:
            connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(expected_sql(name))
        result_df = getattr(queries, name)(spark, medium_dir)
        assert result_df.columns == expected.columns
        assert round_and_sort(result_df.collect()) == round_and_sort(
            expected.fetchall()
        )

    side_by_side(check)


def test_language_accuracy_on_held_out_rows(spark, medium_dir):
    held_out_df = queries.document_languages(spark, medium_dir).filter("held_out")
    rows = held_out_df.join(
        read_sample_table(spark, medium_dir, "documents"), "doc_id"
    ).collect()
    assert sum(
        row.lang_pred == row.lang and not row.rejected for row in rows
    ) > 0.98 * len(rows)


def test_quality_recall_per_label_on_held_out_rows(spark, medium_dir):
    held_out_df = queries.document_quality(spark, medium_dir).filter("held_out")
    rows = held_out_df.join(
        read_sample_table(spark, medium_dir, "labels"), "doc_id"
    ).collect()
    for label, min_recall in [(0, 0.8), (1, 0.95)]:
        predictions = [row.predicted for row in rows if row.quality == label]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


@pytest.mark.parametrize(
    "name",
    [
        "document_languages",
        "document_token_counts",
        "nearest_embeddings",
        "benchmark_contamination",
        "document_quality",
    ],
)
def test_empty_tables_produce_empty_result(
    spark, small_dir, tmp_path, side_by_side, name
):
    for table in TABLES:
        empty_table = pq.read_schema(f"{small_dir}/{table}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{table}.parquet")

    def check(name):
        assert getattr(queries, name)(spark, str(tmp_path)).collect() == []

    side_by_side(check)
