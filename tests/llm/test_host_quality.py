from collections import Counter

import pytest

from buyerlens.llm import queries
from buyerlens.llm.host_quality import (
    MEASURES,
    extract_host,
    evaluate_quality_by_host,
    measure_documents,
)
from buyerlens.llm.statements import QUALITY_VERDICTS_SQL
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    run_duckdb_query,
    split_words,
)
from tests.support import assert_same_rows, get_data_folder, table

SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
EDGE_CASE_TEXTS = [
    "a a a a",
    "a b c",
    "a b c d a b c",
    "x\n \n \nx\nx\r\nX #*$%&|<>+",
    "a b c A b c",
]


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_edge_case_documents(spark):
    records = make_edge_case_rows() + list(enumerate(EDGE_CASE_TEXTS, 20))
    return records, create_documents_df(
        spark,
        [(*r, (None, "a", "b")[i % 3]) for i, r in enumerate(records)],
        SOURCED_DOCUMENT_SCHEMA,
    )


def test_metrics_match_reference_without_python_udfs(spark):
    records, docs = make_edge_case_documents(spark)
    metrics_df = measure_documents(docs)
    assert_same_rows(
        metrics_df.select("doc_id", *MEASURES),
        [(i, *compute_expected_metrics(text)) for i, text in records],
    )
    assert "Python" not in metrics_df._jdf.queryExecution().executedPlan().toString()


def test_rejects_host_only_with_sufficient_sample_size(spark, spread_out):
    host_counts = {"spam": (10, 40), "new": (1, 2), None: (1, 9)} | {
        f"site{n}": (36, 4) for n in range(30)
    }
    texts = [
        (host, text)
        for host, (num_good, num_bad) in host_counts.items()
        for text in [generate_text(1, 80)] * num_good + ["buy now"] * num_bad
    ]
    docs = create_documents_df(
        spark,
        [(i, text, host) for i, (host, text) in enumerate(texts)],
        SOURCED_DOCUMENT_SCHEMA,
    )
    actual = evaluate_quality_by_host(docs).collect()
    assert Counter(row.host for row in actual if row.kept) == {
        host: num_good for host, (num_good, _) in host_counts.items() if host != "spam"
    }
    rates = {row.host: row.host_rate for row in actual}
    assert (
        rates[None] is None
        and 0.1 < rates["site0"] < rates["new"] < 0.5 < rates["spam"] < 0.8
    )


def test_extracts_host_from_url(spark):
    urls_df = table(
        spark,
        "url string",
        [("https://WWW.Example.com:80/a?b",), ("http://m.org",), ("no url",), (None,)],
    )
    assert [row[0] for row in urls_df.select(extract_host("url")).collect()] == [
        "example.com",
        "m.org",
        None,
        None,
    ]


@pytest.mark.parametrize("source", ["sample", "odd rows", "no rows"])
def test_query_matches_reference_sql(spark, tmp_path, source):
    data_dir = get_data_folder("sf0.01") if source == "sample" else str(tmp_path)
    if source != "sample":
        docs = (
            make_edge_case_documents(spark)[1]
            if source == "odd rows"
            else create_documents_df(spark, [], SOURCED_DOCUMENT_SCHEMA)
        )
        docs.write.parquet(f"{data_dir}/documents.parquet")
    assert_same_rows(
        queries.quality_verdicts(spark, data_dir),
        run_duckdb_query(data_dir, QUALITY_VERDICTS_SQL),
    )
