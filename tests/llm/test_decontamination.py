"""Tests for benchmark decontamination. All benchmark questions in this file are synthetic."""

import re
import unicodedata

import pytest

from buyerlens.llm import queries
from buyerlens.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    sample,
)
from tests.support import assert_same_rows, get_data_folder, rows

DISTANCE_QUESTION_TEMPLATE = "{0} walks {2} {4} to meet {1}. {5} then runs {3} {4} with {1}. How many {4} does {0} cover in total?"
BENCHMARK_ITEM = DISTANCE_QUESTION_TEMPLATE.format(
    "Maria", "Tom", 3, "1,200.5", "miles", "She"
)
APPLES_QUESTION_TEMPLATE = "{0} bought {1} apples at the market and gave {2} of them to {3}. How many apples does {0} have left?"
SHORT_BENCHMARK_ITEM = "which river flows through the old town"
BENCHMARK_ITEMS = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, SHORT_BENCHMARK_ITEM),
    (3, "one"),
    (4, None),
    (5, ""),
    (None, generate_text(77, 20)),
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_documents_df(spark, items, "item_id long, text string")


def wrap_in_filler_text(passage):
    return f"{generate_text(1, 30)}. {passage} {generate_text(2, 30)}"


@pytest.mark.parametrize("address_bits", [3, 24])
def test_detects_copies_and_consistent_substitutions_regardless_of_filter_saturation(
    spark, address_bits
):
    inconsistent_variant = "Al walks 1 km to meet Bo. He then runs 2 feet with Cy. How many hours does Di cover in total?"
    cases = [
        (wrap_in_filler_text(BENCHMARK_ITEM), True, False, [1]),
        (
            wrap_in_filler_text(BENCHMARK_ITEM.upper().replace(" ", " \n ")),
            True,
            False,
            [1],
        ),
        (wrap_in_filler_text(BENCHMARK_ITEM.lower()), True, False, [1]),
        (
            wrap_in_filler_text(
                DISTANCE_QUESTION_TEMPLATE.format(
                    "Kenji", "Zoë", "seven", 8, "km", "He"
                )
            ),
            True,
            True,
            [1],
        ),
        (wrap_in_filler_text(" ".join(BENCHMARK_ITEM.split()[:14])), True, False, [1]),
        (
            f"{generate_text(3, 40_000)} {SHORT_BENCHMARK_ITEM}? {BENCHMARK_ITEM}",
            True,
            False,
            [1, 2],
        ),
        (wrap_in_filler_text(generate_text(77, 20)), True, False, []),
        (wrap_in_filler_text(inconsistent_variant), False, False, []),
        (wrap_in_filler_text(" ".join(BENCHMARK_ITEM.split()[:9])), False, False, []),
        (" ".join(map(str, range(50))), False, False, []),
    ]
    docs = create_documents_df(spark, [(i, case[0]) for i, case in enumerate(cases)])
    actual = find_contamination(
        docs, create_benchmark_df(spark), address_bits=address_bits
    ).drop("leaked_tokens")
    assert_same_rows(actual, [(i, *case[1:]) for i, case in enumerate(cases)])


def test_template_slots_match_values_of_any_length_and_format(spark):
    ticket_template = "A ticket costs {} for adults and {} for children, so what does a family of {} pay in total?"
    series_template = (
        "What is the {} term of the series whose {} term is 4 and whose step is 6?"
    )
    items = [
        APPLES_QUESTION_TEMPLATE.format("Maria", 12, 5, "Tom"),
        ticket_template.format("$5", "$3", 4),
        series_template.format("3rd", "1st"),
    ]
    cases = [
        (
            APPLES_QUESTION_TEMPLATE.format(
                "Mary Ann", "twenty-five", "three", "Jean-Luc"
            ),
            0,
        ),
        (
            APPLES_QUESTION_TEMPLATE.format(
                "Mr. Smith", "two hundred", "1/2", "O'Brien"
            ),
            0,
        ),
        (
            "Question: " + APPLES_QUESTION_TEMPLATE.format("McDonald", 7, 2, "DeShawn"),
            0,
        ),
        (ticket_template.format("7 euros", "1 euro", 6), 1),
        (series_template.format("seventh", "2nd"), 2),
    ]
    docs = create_documents_df(
        spark, [(i, wrap_in_filler_text(text)) for i, (text, _) in enumerate(cases)]
    )
    actual = find_contamination(
        docs, create_benchmark_df(spark, list(enumerate(items)))
    ).drop("leaked_tokens")
    assert_same_rows(
        actual, [(i, True, True, [item_id]) for i, (_, item_id) in enumerate(cases)]
    )


def test_short_match_with_long_slot_values_is_not_flagged(spark):
    partial_match = "Anna Maria Luisa De La Cruz bought one hundred twenty five apples at the market and left"
    benchmark_df = create_benchmark_df(
        spark, [(1, APPLES_QUESTION_TEMPLATE.format("Maria", 12, 5, "Tom"))]
    )
    assert rows(
        find_contamination(
            create_documents_df(spark, [(1, partial_match)]), benchmark_df
        )
    ) == [(1, False, 0, False, [])]


def test_item_is_not_shadowed_by_same_template_item_with_repeated_values(spark):
    items = [
        (1, APPLES_QUESTION_TEMPLATE.format("Maria", 5, 5, "Maria")),
        (2, APPLES_QUESTION_TEMPLATE.format("Maria", 12, 5, "Tom")),
    ]
    docs = create_documents_df(
        spark, [(1, APPLES_QUESTION_TEMPLATE.format("Ken", 7, 2, "Al")), items[1]]
    )
    actual = find_contamination(docs, create_benchmark_df(spark, items)).drop(
        "item_ids"
    )
    assert rows(actual) == [(1, True, 21, True), (2, True, 21, False)]


def test_detects_copies_across_unicode_forms_and_in_scripts_without_spaces(spark):
    french = "Quelle est la durée précise de l'été à Genève cette année"
    chinese = "中国最长的河流是哪一条它流经哪些省份"
    copies = [
        unicodedata.normalize("NFD", french),
        french.replace("ré", "r\xadé"),
        f"请回答{chinese}呢",
        chinese[:9],
    ]
    actual = find_contamination(
        create_documents_df(spark, list(enumerate(copies))),
        create_benchmark_df(spark, [(1, french), (2, chinese)]),
    )
    assert rows(actual.select("doc_id", "item_ids")) == [
        (0, [1]),
        (1, [1]),
        (2, [2]),
        (3, []),
    ]


def test_edge_case_rows_are_evaluated_independently(spark):
    contaminated_rows = [
        (7, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
    ]
    docs = create_documents_df(spark, make_edge_case_rows() + contaminated_rows)
    expected = [(i, False, 0) for i, _ in make_edge_case_rows()] + [
        (i, True, 22) for i, _ in contaminated_rows
    ]
    assert_same_rows(
        [row[:3] for row in rows(find_contamination(docs, create_benchmark_df(spark)))],
        expected,
    )
    assert_same_rows(
        drop_contaminated(docs, create_benchmark_df(spark)),
        create_documents_df(spark, make_edge_case_rows()),
    )


def test_detects_all_items_with_common_prefix(spark):
    items = [(i, f"{generate_text(50, 10)} {generate_text(i, 6)}") for i in range(40)]
    actual = find_contamination(
        create_documents_df(
            spark, [(i, wrap_in_filler_text(text)) for i, text in items]
        ),
        create_benchmark_df(spark, items),
    )
    assert all(
        row.leaked_tokens == 16 and row.doc_id in row.item_ids
        for row in actual.collect()
    )


def test_handles_document_that_repeats_entire_benchmark(spark):
    items = [(i, generate_text(i, 30)) for i in range(200)]
    page = "\n".join(f"{text} answer" for _, text in items * 20)
    actual = find_contamination(
        create_documents_df(spark, [(1, page)]), create_benchmark_df(spark, items)
    )
    assert rows(actual) == [(1, True, 200 * 20 * 30, False, list(range(200)))]


def test_handles_empty_tables(spark):
    assert (
        rows(
            find_contamination(
                create_documents_df(spark, []), create_benchmark_df(spark)
            )
        )
        == []
    )
    assert rows(
        find_contamination(
            create_documents_df(spark, [(1, BENCHMARK_ITEM)]),
            create_benchmark_df(spark, []),
        )
    ) == [(1, False, 0, False, [])]


def test_query_flags_sample_documents_with_13_gram_overlap(spark):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.casefold())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in sample("benchmark"))
    )
    expected = {
        row["doc_id"]
        for row in sample("documents")
        if extract_ngrams(row["text"]) & benchmark_ngrams
    }
    actual = (
        queries.benchmark_leaks(spark, get_data_folder("sf0.01"))
        .filter("contaminated")
        .collect()
    )
    assert expected and {row.doc_id for row in actual} == expected
