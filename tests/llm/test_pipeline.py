"""End-to-end tests for the corpus pipeline. The toxic text and the credential in this file are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from buyerlens.llm.queries import tokenizer_file
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, rows, table

BENCHMARK_ITEM = generate_text(100, 30)
TOXIC = (20, f"{generate_text(20, 60)}, you idiot")
COPY = (22, f"{generate_text(21, 90)} more")
LEAK = (23, f"{generate_text(23, 70)} {BENCHMARK_ITEM}")
SECRET = (24, "set password=hunter2hunter2 first")
MASKED = (24, "set password=[SECRET] first")
CLEAN_RECORDS = [
    (1, None),
    (2, ""),
    (None, generate_text(9, 70)),
    (21, generate_text(21, 90)),
]


def write_tables(spark, data_dir, records):
    docs = create_documents_df(spark, records).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "doc_id long, toxic int", []).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_transforms_output_of_previous_stage(spark, tmp_path):
    docs = input_df = write_tables(
        spark, tmp_path, [*CLEAN_RECORDS, TOXIC, COPY, LEAK, SECRET]
    )
    remaining_by_stage = [[COPY, LEAK, SECRET], [LEAK, SECRET], [SECRET], [MASKED]]
    for (stage_name, stage), remaining_records in zip(
        corpus_pipeline.STAGES, remaining_by_stage
    ):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{stage_name}")
        docs = spark.read.parquet(f"{tmp_path}/{stage_name}")
        assert docs.dtypes == input_df.dtypes
        expected = [
            (i, text, None if text is None else len(text))
            for i, text in CLEAN_RECORDS + remaining_records
        ]
        assert_same_rows(docs.select("doc_id", "text", "n_chars"), expected)


def test_pipeline_packs_edge_case_rows_that_pass_all_filters(spark, tmp_path):
    write_tables(spark, tmp_path, [*make_edge_case_rows(), TOXIC, LEAK, SECRET])
    chunks = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    assert {chunk.doc_id for chunk in chunks} == {
        i for i, _ in make_edge_case_rows()
    } - {5} | {24}
    token_ids = np.frombuffer(
        b"".join(chunk.ids for chunk in chunks if chunk.doc_id == 24), "<u4"
    ).tolist()
    assert Tokenizer.from_file(tokenizer_file()).decode(token_ids[:-1]) == MASKED[1]


@pytest.mark.parametrize("records", [[], [TOXIC]])
def test_pipeline_returns_no_rows_for_empty_or_fully_filtered_input(
    spark, tmp_path, records
):
    write_tables(spark, tmp_path, records)
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
