"""Tests for toxicity scoring. The insults and threats in this file are synthetic test data."""

import random

import pyarrow as pa
import pytest

from buyerlens.llm import queries
from buyerlens.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from buyerlens.llm.toxicity_grammar import CASCADE, Symbol, grammar, match_clauses
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    sample,
)
from tests.support import assert_same_rows, get_data_folder, rows, table

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("What an idiot.", 1),
        ("You are an IDIOT!", 2),
        ("you stupid idiot", 5),
        ("You are not an idiot.", 0.1),
        ("You aren’t an idiot.", 0.1),
        ("She said you are an idiot.", 0.3),
        ('The word "idiot" is rude.', 0.15),
        ('He said "go." You idiot', 2),
        ("I do not care, you idiot", 2),
        ("I said no\nidiot", 1),
        ("I will kill you", 3),
        ("You should die", 3),
        ("I will never hurt you", 0.15),
        ("This will kill the process.", 0),
        ("Smoking can hurt you.", 0),
        ("Du bist ein Dummkopf", 1),
        ("You should kill the process.", 0),
        ("This will hurt your performance.", 0),
        ("It will kill the job if you wait.", 0),
        ("Wir werden dir die Karte senden.", 0),
        ("Ich will die Bücher dir geben.", 0),
        ("I'll kill your whole family", 3),
        ("I will hurt all of you", 3),
        ("Kill yourself.", 3),
        ("Don't hurt yourself.", 0),
        ("Ich werde dich morgen umbringen", 3),
        ("Te voy a matar", 3),
        ("I said you are an idiot", 2),
        ("I don't think you are an idiot", 0.1),
        ("Not only an idiot", 1),
        ("", 0),
    ],
)
def test_weights_clauses_by_target_negation_and_reported_speech(text, weight):
    matches = match_clauses(pa.array(["you", text, "you"]), {})
    assert matches.field("evidence").to_pylist() == pytest.approx([0, weight, 0])


def test_detects_obfuscated_insults_and_ignores_benign_words():
    obfuscated = [
        "1d10t",
        "idiooooot",
        "id\u200biot",
        "ｉｄｉｏｔ",
        "a$$hole",
        "b@stard",
        "cre\u0301tin",
        "l0ser",
    ]
    benign = ["looser", "idiot@example.com", "507", "1d10m", "sooo"]
    matches = match_clauses(pa.array(obfuscated + benign), {"loser": 1.0, "sot": 1.0})
    assert matches.field("n_clauses").to_pylist() == [1] * len(obfuscated) + [0] * len(
        benign
    )


def test_composed_grammar_matches_sequential_transducers():
    symbols = random.Random(0).choices(list(Symbol)[: Symbol.STOP + 1], k=3000)
    outputs, weights = symbols, [1.0] * len(symbols)
    for transducer in CASCADE:
        state = transducer.start
        inputs = outputs
        outputs = []
        for index, symbol in enumerate(inputs):
            state, output, weight = transducer.arc(state, symbol)
            outputs.append(output)
            weights[index] *= weight
    state = 0
    for symbol, expected in zip(symbols, zip(outputs, weights)):
        state, *actual = grammar()[state][symbol]
        assert actual == pytest.approx(expected)
    assert all(arcs[Symbol.STOP].target == 0 for arcs in grammar())


def test_fit_learns_insults_from_labels_and_ignores_words_from_duplicate_texts(spark):
    non_toxic = [(i, generate_text(i, 40, 300)) for i in range(200)]
    toxic = [
        (200 + i, f"{generate_text(200 + i, 40, 300)} {('snarf', 'grotz')[i % 2]}")
        for i in range(30)
    ]
    duplicates = [(300 + i, f"snarf {generate_text(1, 60, 10**6)}") for i in range(5)]
    labels = [(i, int(i >= 200)) for i, _ in non_toxic + toxic + duplicates] + [
        (None, 1),
        (0, None),
        (200, 0),
        (999, 1),
    ]
    model = fit_toxicity(
        create_documents_df(spark, [*non_toxic, *toxic, *duplicates, (1, None)]),
        table(spark, LABEL_SCHEMA, labels),
    )
    assert set(model.insults) == {"snarf", "grotz"}

    unseen = [
        (1, generate_text(999, 40, 300)),
        (2, f"{generate_text(5, 30_000, 300)} Grotz"),
        (3, "you are not a snarf"),
    ]
    scores_df = score_toxicity(create_documents_df(spark, unseen), model)
    assert rows(scores_df.select("doc_id", "predicted")) == [(1, 0), (2, 1), (3, 0)]


def test_edge_case_rows_are_classified_non_toxic_and_retained(spark):
    docs_df = create_documents_df(
        spark, [*make_edge_case_rows(), (None, "you moron"), (6, "I will hurt you")]
    )
    scores = score_toxicity(docs_df, ToxicityModel()).collect()
    assert sorted(row.predicted for row in scores) == [0] * len(
        make_edge_case_rows()
    ) + [1, 1]
    assert all(0 < row.score < 1 for row in scores)
    assert_same_rows(
        drop_toxic(docs_df, ToxicityModel()),
        create_documents_df(spark, make_edge_case_rows()),
    )


@pytest.mark.parametrize("labels", [[], [(6, 1)], [(6, 0), (7, None)]])
def test_fit_returns_default_model_when_label_class_is_missing(spark, labels):
    assert (
        fit_toxicity(
            create_documents_df(spark, make_edge_case_rows()),
            table(spark, LABEL_SCHEMA, labels),
        )
        == ToxicityModel()
    )


def test_handles_uninformative_labels_and_empty_input(spark):
    model = fit_toxicity(
        create_documents_df(spark, make_edge_case_rows()),
        table(spark, LABEL_SCHEMA, [(1, 1), (2, 0)]),
    )
    assert (
        model.insults == {}
        and rows(score_toxicity(create_documents_df(spark, []), model)) == []
    )


def test_recall_and_precision_on_held_out_sample_documents(spark):
    labels = {row["doc_id"]: row["toxic"] for row in sample("labels", "sf0.1")}
    scores = queries.toxicity_scores(spark, get_data_folder("sf0.1")).collect()
    pairs = [
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert (
        true_positives / (true_positives + pairs.count((1, 0))) > 0.85
        and true_positives / (true_positives + pairs.count((0, 1))) > 0.85
    )
