import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from buyerlens.llm import queries
from buyerlens.llm.bloom import build_bloom_filter, slice_bits
from buyerlens.llm.language_id import fit_language_filters, identify_languages
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    sample,
)
from tests.support import get_data_folder, rows

LABELLED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


def test_bloom_filter_has_no_false_negatives_and_estimates_false_positive_rate(spark):
    entries_df = spark.range(40_000).select(
        xxhash64("id").alias("key"), (col("id") % 10).alias("slice"), "id"
    )
    bloom = build_bloom_filter(
        entries_df.filter("id < 20000"), slices=10, address_bits=13
    )
    masks = bloom.masks(entries_df.toArrow()["key"].to_numpy())
    for slice_index in range(10):
        assert slice_bits(masks[slice_index:20_000:10], slice_index).all()
        assert slice_bits(masks[20_000:], slice_index).mean() == pytest.approx(
            bloom.false_positive_rate(slice_index), rel=0.1
        )


def test_bloom_filter_over_size_limit_raises(spark):
    with pytest.raises(ValueError, match="bytes"):
        build_bloom_filter(spark.range(0), slices=257, address_bits=22)


def test_supports_more_than_eight_languages(spark):
    def generate_language_text(lang_index, seed):
        return "".join(
            c if c == " " else chr(0x4E00 + 300 * lang_index + ord(c))
            for c in generate_text(seed, 200)
        )

    filters = fit_language_filters(
        create_documents_df(
            spark,
            [(n, generate_language_text(n, 0), f"l{n}") for n in range(20)],
            LABELLED_DOCUMENT_SCHEMA,
        )
    )
    predictions = identify_languages(
        create_documents_df(
            spark, [(n, generate_language_text(n, 1)) for n in range(20)]
        ),
        filters,
    ).collect()
    assert all(row.lang_pred == f"l{row.doc_id}" for row in predictions)


def test_prediction_corrects_for_false_positives_of_saturated_filter(spark):
    high_cardinality_text = " ".join(
        "".join(map(chr, word))
        for word in np.random.default_rng(0).integers(0x4E00, 0x9000, (350, 3))
    )
    training_df = create_documents_df(
        spark,
        [(1, high_cardinality_text, "crowded"), (2, generate_text(0, 12), "sparse")],
        LABELLED_DOCUMENT_SCHEMA,
    )
    filters = fit_language_filters(training_df, address_bits=12)
    (prediction,) = identify_languages(
        create_documents_df(spark, [(3, generate_text(1, 300))]), filters
    ).collect()
    assert (
        prediction.lang_pred == "sparse"
        and prediction.score < filters.false_positive_rates[0]
    )


def test_edge_case_rows_get_trained_language_unless_text_has_no_letters(spark):
    records = [*make_edge_case_rows(), (10, "12 + 3 ²!"), (11, "ξ")]
    training_records = [
        (*record, "xx" if i % 2 else None)
        for i, record in enumerate(make_edge_case_rows())
    ] + [(1, "42", "yy")]
    predictions = identify_languages(
        create_documents_df(spark, records),
        fit_language_filters(
            create_documents_df(spark, training_records, LABELLED_DOCUMENT_SCHEMA)
        ),
    )
    expected = [
        (i, "xx" if any(map(str.isalpha, text or "")) else "und") for i, text in records
    ]
    assert sorted(map(str, (row[:2] for row in rows(predictions)))) == sorted(
        map(str, expected)
    )
    assert all(0 <= row.score <= 1 for row in predictions.collect())


def test_language_is_undetermined_without_training_data(spark):
    filters = fit_language_filters(
        create_documents_df(spark, [], LABELLED_DOCUMENT_SCHEMA)
    )
    assert rows(
        identify_languages(create_documents_df(spark, [(1, "words")]), filters)
    ) == [(1, "und", 0.0)]
    assert rows(identify_languages(create_documents_df(spark, []), filters)) == []


def test_query_is_accurate_on_held_out_sample_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in sample("documents")}
    predictions = (
        queries.predicted_languages(spark, get_data_folder("sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in predictions]) > 0.97
