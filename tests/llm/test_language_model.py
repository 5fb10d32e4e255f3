from collections import Counter
from math import log10

import pytest
from pyspark.sql.functions import col, lit

from buyerlens.llm import queries
from buyerlens.llm.language_model import score_texts
from tests.llm.corpus import (
    create_documents_df,
    in_fold,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    sample,
    split_words,
)
from tests.support import assert_same_rows, get_data_folder, rows


class ReferenceLanguageModel:
    """Recursive n-gram model with interpolated absolute discounting. ``None`` marks the start and end of a text."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.totals, self.followers = Counter(), Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.followers[ngram[:-1]] += 1

    def grams(self, text):
        tokens = (None, *split_words(lower_ascii(text)), None)
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        total = self.totals[ngram[:-1]]
        num_continuations = self.followers[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (total + num_continuations + 1)
        lower_order_prob = self.probability(ngram[1:])
        return (
            (
                max(self.counts[ngram] - 0.75, 0)
                + 0.75 * num_continuations * lower_order_prob
            )
            / total
            if total
            else lower_order_prob
        )

    def scores(self, text):
        ngrams = self.grams(text)
        in_vocab_count = sum(ngram[-1:] in self.counts for ngram in ngrams)
        unigram_log_prob = sum(log10(self.probability(ngram[-1:])) for ngram in ngrams)
        return (
            len(ngrams),
            in_vocab_count,
            self.totals[()],
            unigram_log_prob,
            sum(log10(self.probability(ngram)) for ngram in ngrams),
        )


def test_reference_probabilities_sum_to_one():
    model = ReferenceLanguageModel(["a b a b c", "b a", ""], 3)
    for context in [(None,), ("a", "b"), ("c", "a"), ("new", "new")]:
        assert sum(
            model.probability((*context, word))
            for word in ("a", "b", "c", None, "unseen")
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_for_edge_case_rows_across_blocks(spark, order):
    records = make_edge_case_rows() + [
        (20 + i, generate_text(i, 3 * i, vocabulary=12)) for i in range(60)
    ]
    model = ReferenceLanguageModel(
        [text for i, text in records if i is not None and i % 2 == 0], order
    )
    expected = [
        (i, i is not None and i % 2 == 0, *model.scores(text)) for i, text in records
    ]
    actual = score_texts(
        create_documents_df(spark, records),
        col("doc_id") % 2 == 0,
        order,
        block_bytes=15_000,
    )
    assert_same_rows(actual, expected)


def test_tree_aggregation_preserves_scores(spark):
    records = make_edge_case_rows() + [
        (20 + i, generate_text(i, 3 * i, vocabulary=12)) for i in range(60)
    ]
    model = ReferenceLanguageModel(
        [text for i, text in records if i is not None and i % 2 == 0], 2
    )
    expected = [
        (i, i is not None and i % 2 == 0, *model.scores(text)) for i, text in records
    ]
    actual = score_texts(
        create_documents_df(spark, records),
        col("doc_id") % 2 == 0,
        2,
        block_bytes=15_000,
        fan_out=4,
    )
    assert_same_rows(actual, expected)


def test_scores_are_zero_without_training_data(spark):
    assert rows(score_texts(create_documents_df(spark, [(1, "a b")]), lit(False))) == [
        (1, False, 3, 0, 0, 0.0, 0.0)
    ]
    assert rows(score_texts(create_documents_df(spark, []), lit(True))) == []


def test_query_matches_reference_and_outperforms_unigram_baseline_on_held_out_texts(
    spark,
):
    records = [
        (row["doc_id"], in_fold(row["doc_id"], 7, 2), row["text"])
        for row in sample("documents")
    ]
    model = ReferenceLanguageModel(
        [text for _, held_out, text in records if not held_out], 3
    )
    actual = rows(queries.fluency_scores(spark, get_data_folder("sf0.01")))
    assert_same_rows(
        actual, [(i, held_out, *model.scores(text)) for i, held_out, text in records]
    )
    assert sum(row[-1] - row[-2] for row in actual if row[1]) > 0
