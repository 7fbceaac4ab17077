"""Test each pipeline stage on a corpus seeded with one example of each edge case."""

import pyarrow as pa
import pytest

import corpus_pipeline
from tallymart.runtime.scratch import materialize
from tests.llm.corpora import create_corpus, replace_random_words, generate_text, table

ITEM = generate_text("item", 30)
# Fake credential, used only for testing.
CREDENTIAL = "9f2c41d7e08b5a36c1f4d29e7b60a853"
KINDS = ["north", "north", "north", "south"]
CLEAN_ROWS = [
    (i, generate_text(i, 120, KINDS[i % 4]), KINDS[i % 4], f"site{i % 3}")
    for i in range(200)
]
DIRTY_ROWS = [
    (300, None, "north", None),
    (301, "", None, "site0"),
    (302, "αβγ δεζη θικλμ νξο πρστυ φχψω " * 9, None, "site0"),
    (303, *CLEAN_ROWS[0][1:]),
    (304, replace_random_words(CLEAN_ROWS[1][1], 0, 1), "north", "site0"),
    (
        305,
        f"{generate_text(305, 90)} {ITEM} {generate_text(-305, 40)}",
        "north",
        "site0",
    ),
    (306, f'{generate_text(306, 90)} token = "{CREDENTIAL}"', "north", None),
    (307, generate_text(307, 20_000), None, "site1"),
    (None, generate_text(308, 90), "north", "site1"),
    CLEAN_ROWS[2],
]


def write_corpus(spark, data_dir, rows):
    create_corpus(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = table(
        spark, [(1, ITEM)], {"item_id": pa.int64(), "text": pa.string()}
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, CLEAN_ROWS + DIRTY_ROWS)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    expected_ids = {row[0] for row in CLEAN_ROWS + DIRTY_ROWS}
    *filter_stages, (_, mixing_stage) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, [{300, 301, 302}, {303, 304, None}, {305}, set()]
    ):
        docs_df, expected_ids = (
            materialize(stage(spark, docs_df, data_dir)),
            expected_ids - dropped_ids,
        )
        assert docs_df.dtypes == expected_dtypes, name
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == expected_ids, name

    rows = {row.doc_id: row for row in docs_df.collect()}
    assert docs_df.count() == len(rows) and all(
        rows[row[0]][:4] == row for row in CLEAN_ROWS
    )
    assert rows[306].text.endswith('"[SECRET]"') and rows[306].n_chars == len(
        rows[306].text
    )

    mixed_rows = mixing_stage(
        spark, docs_df.filter("doc_id != 307"), data_dir
    ).collect()
    assert sum(row.lang == "south" for row in mixed_rows) / len(
        mixed_rows
    ) == pytest.approx(0.5, abs=0.05)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
