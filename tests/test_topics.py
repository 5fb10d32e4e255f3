"""Test that blockwise LDA training on review comments learns the same topics as MLlib's per-document training."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from buyerlens.functions.text import tokenize_words
from buyerlens.models import comments
from buyerlens.tables import REVIEW_MESSAGE
from tests.support import table


def test_topics_and_saved_model_match_mllib_without_per_document_training(
    spark, spread_out, tmp_path, monkeypatch
):
    # Synthetic comments of 1 to 40 words, plus one with no words and one with only a rare word.
    rng = np.random.default_rng(3)
    vocabulary = [f"x{first}{second}" for first in "bcdfgh" for second in "jklmnpq"]
    texts = [
        " ".join(rng.choice(vocabulary[n % 3 :: 1 + n % 2], 1 + n % 40))
        for n in range(200)
    ] + ["!!!", "raro"]
    schema = f"review_id string, order_id string, review_score int, {REVIEW_MESSAGE} string, review_creation_date timestamp"
    reviews = table(
        spark,
        schema,
        [(f"r{n}", "o", 1 + n % 5, text, None) for n, text in enumerate(texts)],
    )

    max_iters, original_fit = [], LDA._fit
    monkeypatch.setattr(
        LDA,
        "_fit",
        lambda lda, df: max_iters.append(lda.getMaxIter()) or original_fit(lda, df),
    )
    topic_mixes = dict(
        comments.review_topics(reviews, str(tmp_path), topics=3)
        .select("review_id", "topic_mix")
        .collect()
    )
    assert not any(max_iters)

    monkeypatch.setattr(comments, "fit_topics", LDA.fit)
    expected = comments.review_topics(
        reviews, str(tmp_path / "plain"), topics=3
    ).collect()
    assert topic_mixes == {
        row.review_id: pytest.approx(row.topic_mix, abs=1e-9) for row in expected
    }

    saved_model = PipelineModel.load(str(tmp_path / "model"))
    assert saved_model.stages[-1].getMaxIter() == comments.TOPIC_PASSES
    for row in saved_model.transform(
        reviews.withColumn("words", tokenize_words(reviews[REVIEW_MESSAGE]))
    ).collect():
        assert list(row.topicDistribution) == pytest.approx(
            topic_mixes[row.review_id] or [0, 0, 0], abs=1e-9
        )


@pytest.mark.parametrize(
    "lengths",
    [[0, 1, 5, 6, 7, 8, 9, 70] * 3000 + [20_000] * 2, [3, 0]],
    ids=["many batches and blocks", "empty draws"],
)
def test_blockwise_fit_matches_mllib_topic_weights(spark, lengths):
    rng, vocab_size = np.random.default_rng(4), 20_000
    term_indices = (
        np.sort(rng.choice(max(length, 300), length, replace=False))
        for length in lengths
    )
    vectors = [
        (Vectors.sparse(vocab_size, indices, rng.random(len(indices)) < 0.9),)
        for indices in term_indices
    ]
    documents = spark.createDataFrame(
        spark.sparkContext.parallelize(vectors, 2), ["features"]
    )
    lda = LDA(k=3, maxIter=8, seed=2, subsamplingRate=1.0, learningOffset=1.0)
    lda.setParams(
        topicConcentration=0.01, docConcentration=[0.4], optimizeDocConcentration=False
    )
    actual = comments.fit_topics(lda, documents)
    expected = lda.fit(documents)
    np.testing.assert_allclose(
        actual.topicsMatrix().toArray(), expected.topicsMatrix().toArray(), rtol=1e-8
    )
