import hashlib
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buyerlens.llm import queries
from buyerlens.llm.repeated_passages import remove_repeated_passages
from buyerlens.llm.suffix_array import sort_suffixes
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    sample,
)
from tests.support import assert_same_rows, get_data_folder, rows


def remove_repeated_passages_brute_force(records, width):
    texts = [
        (i, math.inf if i is None else i, (text or "").encode()) for i, text in records
    ]
    first_rank_by_window = {}
    for _, rank, data in sorted(texts, key=lambda text: text[1]):
        for start in range(len(data) - width + 1):
            first_rank_by_window.setdefault(data[start : start + width], rank)
    for doc_id, rank, data in texts:
        removal_mask = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if first_rank_by_window[data[start : start + width]] < rank:
                removal_mask[start : start + width] = True
        spans = (
            np.flatnonzero(np.diff(removal_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        retained_bytes = np.frombuffer(data, np.uint8)[~removal_mask].tobytes()
        yield doc_id, len(data), [
            {"start": start, "end": end} for start, end in spans
        ], retained_bytes


def assert_suffixes_sorted(data, depth):
    suffix_array = sort_suffixes(np.frombuffer(data, np.uint8), depth).tolist()
    prefixes = [
        data[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a" * 9, b"ab" * 7, b"\xff", b"c", b"abc" * 20]), max_size=30
    ),
    st.integers(9, 200),
)
def test_sorts_suffixes_to_requested_depth(parts, depth):
    assert_suffixes_sorted(b"".join(parts), depth)


def test_sorts_suffixes_when_pointers_change_between_batches():
    assert_suffixes_sorted(
        "".join(
            random.Random(0).choices(
                [generate_text(i, 4, 5) for i in range(6)], k=12_000
            )
        ).encode(),
        50,
    )


@pytest.mark.parametrize(
    ("width", "common_anchor"), [(50, 4096), (50, 3), (50, 0), (17, 0)]
)
def test_matches_brute_force_on_edge_cases_and_shared_passages(
    spark, width, common_anchor
):
    passage = "".join(random.Random(1).choices("abcdefgh", k=400))
    records = make_edge_case_rows() + [
        (10, "x" * 300),
        (11, "xy" * 200),
        (12, "yx" * 90),
    ]
    records += [
        (20, passage),
        (21, f"<{passage[:49]}>"),
        (22, f"<{passage[100:150]}>"),
        (23, passage[-50:]),
    ]
    records += [(24, passage[:60] + passage[200:260]), (25, generate_text(25, 20) * 2)]
    records += [
        (
            100 + i,
            f"{generate_text(i, 6)} {passage[300 : 330 + i % 50]} {generate_text(-i - 500, 6)}",
        )
        for i in range(300)
    ]
    actual_df = remove_repeated_passages(
        create_documents_df(spark, records), width, 40_000, common_anchor
    )
    assert_same_rows(actual_df, remove_repeated_passages_brute_force(records, width))


@pytest.mark.parametrize("records", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_handles_empty_null_and_shorter_than_window_input(spark, records):
    assert_same_rows(
        remove_repeated_passages(create_documents_df(spark, records)),
        remove_repeated_passages_brute_force(records, 50),
    )


def test_passage_removals_matches_brute_force_on_sample_data(spark):
    results = remove_repeated_passages_brute_force(
        [(row["doc_id"], row["text"]) for row in sample("documents")], 50
    )
    expected = [
        (i, n, n - len(retained), len(spans), hashlib.sha256(retained).hexdigest())
        for i, n, spans, retained in results
    ]
    assert_same_rows(
        rows(queries.passage_removals(spark, get_data_folder("sf0.01"))), expected
    )
