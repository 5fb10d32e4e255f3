"""Score documents for toxicity using the clause grammar, with an insult lexicon and calibration learned from labels."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    exp,
    inline,
    log1p,
    xxhash64,
)

from buyerlens.llm import arrays
from buyerlens.llm.documents import (
    DOC_ID,
    TEXT,
    doc_id,
    map_text_batches,
    apply_text_udf,
    sanitize_text,
)
from buyerlens.llm.storage import materialize
from buyerlens.llm.toxicity_grammar import MATCH_SCHEMA, match_clauses, tokenize

LABEL = "toxic"

# Minimum number and fraction of a word's documents that must be toxic for it to be a candidate insult.
MIN_DOCUMENTS = 4
MIN_PRECISION = 0.6
# Minimum mean attribution share, relative to the other candidates in those documents, for it to be accepted.
MIN_ATTRIBUTION = 0.05
_ATTRIBUTION_PASSES = 2


@dataclass(frozen=True)
class ToxicityModel:
    """``score = sigmoid(bias + slope * ln(1 + evidence))``. The defaults apply when no labels are available."""

    insults: Mapping[str, float] = field(default_factory=dict)
    bias: float = -3.0
    slope: float = 6.0

    def matches(self) -> Column:
        return apply_text_udf(
            lambda texts: match_clauses(texts, self.insults), MATCH_SCHEMA
        )

    def score(self, matches: Column) -> Column:
        return 1 / (1 + exp(-self.bias - self.slope * log1p(matches["evidence"])))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 100_000,
    max_insults: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Samples at most ``max_labels`` ids by hash and learns at most ``max_insults`` words. Label rows containing a null
    are ignored, and an id with conflicting labels counts as toxic. Returns the default model unless both classes are
    present.
    """
    valid_labels = (
        labels.select(doc_id(), col(LABEL).cast("int").alias(LABEL))
        .filter(col(LABEL).isin(0, 1))
        .dropna()
    )
    sampled_labels = (
        valid_labels.groupBy(DOC_ID)
        .agg(F.max(LABEL).alias(LABEL))
        .orderBy(xxhash64(DOC_ID))
        .limit(max_labels)
    )
    sample = materialize(
        docs.select(doc_id(), sanitize_text()).join(broadcast(sampled_labels), DOC_ID)
    )
    if sample.select(LABEL).distinct().count() < 2:
        return ToxicityModel()
    return _calibrate(ToxicityModel(_learn_insults(sample, max_insults)), sample)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each document for toxicity based on its text alone.

    Returns one row per input row: ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 if ``score >= 0.5``), ``n_clauses``
    (the number of abusive clauses matched) and ``evidence`` (the sum of their weights).

    Null or empty text matches no clauses and gets the minimum score. Null and duplicate ids pass through; other columns
    are ignored. Texts are never truncated, and empty input returns no rows.
    """
    matched = docs.select(doc_id(), model.matches().alias("matches"))
    score = model.score(col("matches"))
    return matched.select(
        DOC_ID,
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        "matches.*",
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_toxicity`` would score below 0.5, preserving all columns."""
    return docs.filter(model.score(model.matches()) < 0.5)


def _words_by_document(
    batch: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the batch's vocabulary and its distinct (document index, word code) pairs as two arrays."""
    tokens = tokenize(batch[TEXT])
    pairs = np.sort(arrays.owners(tokens.counts) << 32 | tokens.codes)
    return tokens.vocabulary, *np.divmod(pairs[arrays.run_start_mask(pairs)], 1 << 32)


def _learn_insults(sample: DataFrame, max_insults: int) -> dict[str, float]:
    """Learn the words that predict toxicity, each weighted by the fraction of its documents that are toxic.

    Counts alone would flag every word in a toxic text that is duplicated a few times, plus some rare words by chance.
    To correct for this, each toxic document splits one unit of attribution among its candidate words, favouring those
    with the most support. Words that only occur alongside many other candidates, or alongside stronger predictors, fall
    below the threshold.
    """

    def count_doc_frequencies(batch: pa.RecordBatch) -> pa.Table:
        vocabulary, doc_indices, word_codes = _words_by_document(batch)
        toxic_counts = np.bincount(
            word_codes, batch[LABEL].to_numpy()[doc_indices], len(vocabulary)
        ).astype(np.int64)
        return pa.table(
            {
                "word": vocabulary,
                "all": np.bincount(word_codes, minlength=len(vocabulary)),
                LABEL: toxic_counts,
            }
        )

    word_stats = map_text_batches(
        sample, count_doc_frequencies, f"word string, all long, {LABEL} long"
    ).groupBy("word")
    word_stats = word_stats.agg(
        F.sum(LABEL).alias(LABEL),
        (F.sum(LABEL) / (F.sum("all") + 1)).alias("precision"),
    )
    word_stats = word_stats.filter(
        (col(LABEL) >= MIN_DOCUMENTS) & (col("precision") >= MIN_PRECISION)
    )
    candidates = {
        row.word: row
        for row in word_stats.orderBy(desc(LABEL), "word").take(max_insults)
    }

    def extract_candidates(texts: pa.Array) -> pa.Array:
        tokens = tokenize(texts)
        tokens = tokens.only(
            pc.is_in(tokens.vocabulary, pa.array(candidates.keys(), pa.string()))
        )
        return arrays.list_array(tokens.vocabulary.take(tokens.codes), tokens.counts)

    candidate_words = array_distinct(
        apply_text_udf(extract_candidates, "array<string>")
    ).alias("words")
    toxic_docs = materialize(sample.filter(col(LABEL) == 1).select(candidate_words))
    attribution = {word: row[LABEL] * row.precision for word, row in candidates.items()}
    for _ in range(_ATTRIBUTION_PASSES):
        attribution = _compute_attribution(toxic_docs, attribution)
    return {
        word: candidates[word].precision
        for word, share in attribution.items()
        if share >= MIN_ATTRIBUTION
    }


def _compute_attribution(
    toxic_docs: DataFrame, word_weights: Mapping[str, float]
) -> dict[str, float]:
    """Normalize ``word_weights`` within each document and return each word's mean share across its documents."""

    def compute_shares(word_lists: pa.Array) -> pa.Array:
        sizes = word_lists.value_lengths().to_numpy()
        weights = np.array(
            [word_weights[word] for word in word_lists.flatten().to_pylist()]
        )
        doc_indices = arrays.owners(sizes)
        return arrays.list_array(
            weights / np.bincount(doc_indices, weights)[doc_indices], sizes
        )

    with_shares = toxic_docs.withColumn(
        "shares", arrow_udf(compute_shares, "array<double>")("words")
    )
    return dict(
        with_shares.select(inline(arrays_zip("words", "shares")))
        .groupBy("words")
        .avg("shares")
        .collect()
    )


def _calibrate(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit the bias and slope by logistic regression on binned evidence, L2-regularized towards their defaults."""
    binned = sample.select(
        F.round(log1p(model.matches()["evidence"]), 2).alias("level"), LABEL
    )
    log_evidence, total_counts, toxic_counts = np.array(
        sorted(binned.groupBy("level").agg(count("*"), F.sum(LABEL)).collect())
    ).T
    features = np.column_stack([np.ones_like(log_evidence), log_evidence])
    prior = np.array([model.bias, model.slope])

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            total_counts @ np.logaddexp(0, logits)
            - toxic_counts @ logits
            + np.sum((weights - prior) ** 2) / 2
        )

    weights = prior
    for _ in range(50):
        probabilities = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = (
            features.T @ (total_counts * probabilities - toxic_counts) + weights - prior
        )
        newton_step = np.linalg.solve(
            features.T * (total_counts * probabilities * (1 - probabilities)) @ features
            + np.eye(2),
            gradient,
        )
        weights = min(
            (weights - newton_step / 2**halvings for halvings in range(12)), key=loss
        )
    return replace(model, bias=float(weights[0]), slope=max(float(weights[1]), 0.0))
