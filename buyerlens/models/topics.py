"""Latent Dirichlet allocation (LDA) optimised for large collections of short documents.

``LDA.fit`` runs inference one document at a time, so per-document overhead dominates on short texts. Here each
task runs vectorised inference on blocks of documents, and Spark aggregates the topic-word counts.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    monotonically_increasing_id,
    spark_partition_id,
    unwrap_udt,
)

from buyerlens.shipping import ship_library
from buyerlens.sources.parquet import parquet_sink
from buyerlens.sources.scratch import create_scratch_folder

# Inference runs once a block of similar-length documents reaches this many words, which bounds task memory.
BLOCK_WORDS = 1 << 14

# A document has converged once the mean absolute change in its topic weights is at most this value.
_CONVERGENCE_TOLERANCE = 1e-3
# Prevents division by zero for words with zero weight in every topic.
_EPSILON = 1e-100
_DIGAMMA_SERIES = (-1 / 12, 691 / 32760, -1 / 132, 1 / 240, -1 / 252, 1 / 120, -1 / 12)


class _Block(NamedTuple):
    """One column per document: padded word IDs (``slots``), sample counts (``draws``) and current topic ``weights``."""

    slots: np.ndarray
    draws: np.ndarray
    weights: np.ndarray


def fit_topics(lda: LDA, documents: DataFrame) -> LocalLDAModel:
    """Fit a model that matches ``lda.fit(documents)`` up to rounding, using the same updates and random draws.

    The features must be sparse binary vectors with stable partitioning, e.g. from a checkpoint. ``lda`` must
    use the online optimizer with both concentration parameters set and fixed.
    """
    spark = documents.sparkSession
    ship_library(spark)
    # Random initialisation depends only on the seed and the vocabulary size.
    initial_model = lda.copy({lda.maxIter: 0}).fit(documents.limit(1))
    weights = initial_model.topicsMatrix().toArray().T
    rng = spark._jvm.java.util.Random(lda.getSeed())
    # Skip the first seed, which initialisation has already consumed.
    rng.nextLong()

    vector = unwrap_udt(lda.getFeaturesCol())
    word_ids = F.filter(vector["indices"], lambda _, i: vector["values"][i] > 0)
    corpus = documents.select(
        spark_partition_id().alias("part"),
        monotonically_increasing_id().alias("id"),
        word_ids.alias("slots"),
    ).persist()
    num_partitions = documents.rdd.getNumPartitions()
    iteration = 0
    try:
        for _ in range(lda.getMaxIter()):
            minibatch = corpus.sample(True, lda.getSubsamplingRate(), rng.nextLong())
            if minibatch.isEmpty():
                continue
            iteration += 1
            initial_mixtures = _initial_topic_mixtures(
                spark, rng.nextLong(), num_partitions, lda.getK()
            )
            counts = _word_counts(
                minibatch,
                _exp_dirichlet_expectation(weights.T).T,
                initial_mixtures,
                lda.getDocConcentration(),
            )
            if counts is not None:
                learning_rate = (
                    lda.getLearningOffset() + iteration
                ) ** -lda.getLearningDecay()
                estimate = (
                    counts / lda.getSubsamplingRate() + lda.getTopicConcentration()
                )
                weights = (1 - learning_rate) * weights + learning_rate * estimate
    finally:
        corpus.unpersist()
    return _with_weights(
        spark, initial_model.copy({initial_model.maxIter: lda.getMaxIter()}), weights
    )


def _initial_topic_mixtures(
    spark: SparkSession, seed: int, num_partitions: int, num_topics: int
) -> np.ndarray:
    """Sample a near-uniform initial topic mixture per partition, using the same random generator as MLlib."""
    distributions = spark._jvm.breeze.stats.distributions
    commons_random = spark._jvm.org.apache.commons.math3.random
    gamma = distributions.Gamma
    basis = distributions.RandBasis
    generator = commons_random.MersenneTwister
    samples = (
        gamma(100.0, 0.01, basis(generator(seed + i))).sample(num_topics)
        for i in range(num_partitions)
    )
    return np.array([sample.mkString(" ").split() for sample in samples], dtype=float)


def _with_weights(
    spark: SparkSession, model: LocalLDAModel, weights: np.ndarray
) -> LocalLDAModel:
    """Return a copy of the model with new topic-word weights. MLlib can only load these from a saved model."""
    model_path = f"{create_scratch_folder(spark, 'lda')}/model"
    model.save(model_path)
    model_data = spark.read.parquet(f"{model_path}/data")
    updated_row = model_data.first().asDict() | {
        "topicsMatrix": DenseMatrix(*weights.T.shape, weights.ravel())
    }
    parquet_sink(
        spark.createDataFrame([updated_row], model_data.schema), f"{model_path}/data"
    )
    return LocalLDAModel.load(model_path)


def _word_counts(
    corpus: DataFrame,
    word_weights: np.ndarray,
    initial_mixtures: np.ndarray,
    prior: list[float],
) -> np.ndarray | None:
    """Return expected topic-word counts given per-topic ``word_weights``, or None if the corpus has no words."""
    num_topics, vocab_size = word_weights.shape
    topic_cols = [f"topic_{topic}" for topic in range(num_topics)]
    # Append a padding token with zero weight in every topic.
    broadcast_params = corpus.sparkSession.sparkContext.broadcast(
        (np.pad(word_weights, [(0, 0), (0, 1)]).copy(), initial_mixtures)
    )

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        padded_weights, mixtures = broadcast_params.value
        blocks = (
            block for batch in batches for block in _blocks(batch, mixtures, vocab_size)
        )
        stats = _infer(blocks, padded_weights, np.array(prior)[:, None])
        nonzero_ids = np.flatnonzero(stats[:, :vocab_size].any(axis=0))
        yield pa.record_batch(
            [nonzero_ids, *stats[:, nonzero_ids]], ["slot", *topic_cols]
        )

    partition_stats = corpus.mapInArrow(
        compute_partition_stats,
        ", ".join(["slot long", *(f"{name} double" for name in topic_cols)]),
    )
    word_ids, *sums = (
        column.to_numpy()
        for column in partition_stats.groupBy("slot").sum(*topic_cols).toArrow().columns
    )
    broadcast_params.destroy()
    counts = np.zeros(word_weights.shape)
    counts[:, word_ids] = word_weights[:, word_ids] * sums
    return counts if len(word_ids) else None


def _blocks(
    batch: pa.RecordBatch, initial_mixtures: np.ndarray, padding_id: int
) -> Iterator[_Block]:
    """Yield blocks of non-empty documents, bucketed by length and padded to the next power of two."""
    _, row_indices, sample_counts = np.unique(
        batch["id"].to_numpy(), return_index=True, return_counts=True
    )
    offsets = batch["slots"].offsets.to_numpy()
    word_ids = batch["slots"].values.to_numpy().astype(np.intp)
    starts = offsets[row_indices]
    lengths = np.diff(offsets)[row_indices]
    partition_ids = batch["part"].to_numpy()[row_indices]
    padded_lengths = np.where(
        lengths > 0, 2 ** np.ceil(np.log2(np.maximum(lengths, 4))), 0
    ).astype(int)
    for padded_length in np.unique(padded_lengths[padded_lengths > 0]):
        bucket = np.flatnonzero(padded_lengths == padded_length)
        block_size = max(BLOCK_WORDS // padded_length, 1)
        positions = np.arange(padded_length)
        for doc_indices in np.split(bucket, range(block_size, len(bucket), block_size)):
            padded_ids = word_ids.take(
                starts[doc_indices] + positions[:, None], mode="clip"
            )
            padded_ids[positions[:, None] >= lengths[doc_indices]] = padding_id
            yield _Block(
                padded_ids,
                sample_counts[doc_indices],
                initial_mixtures.T.take(partition_ids[doc_indices], axis=1),
            )


def _infer(
    blocks: Iterable[_Block], word_weights: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Infer topic mixtures and return topic-word sufficient statistics, not yet multiplied by ``word_weights``.

    A few documents converge much more slowly than the rest, so they carry over to the next block of the same
    padded length.
    """
    stats, pending = np.zeros(word_weights.shape), {}
    for block in blocks:
        padded_length = len(block.slots)
        if padded_length in pending:
            block = _Block(
                *(
                    np.concatenate(pair, axis=-1)
                    for pair in zip(pending[padded_length], block)
                )
            )
        while block.slots.size >= BLOCK_WORDS:
            block = _iterate_until_half_converged(block, word_weights, prior, stats)
        pending[padded_length] = block
    for block in pending.values():
        while block.slots.size:
            block = _iterate_until_half_converged(block, word_weights, prior, stats)
    return stats


def _iterate_until_half_converged(
    block: _Block, word_weights: np.ndarray, prior: np.ndarray, stats: np.ndarray
) -> _Block:
    """Iterate until at least half the documents converge, add those to ``stats`` in place and return the rest."""
    token_weights, doc_weights = word_weights.take(block.slots, axis=1), block.weights
    mixtures = _exp_dirichlet_expectation(doc_weights)
    is_active = np.ones(len(block.draws), dtype=bool)
    while 2 * np.count_nonzero(is_active) > len(is_active):
        prev_weights, doc_weights = (
            doc_weights,
            mixtures
            * np.einsum(
                "tpd,pd->td", token_weights, 1 / _likelihoods(token_weights, mixtures)
            )
            + prior,
        )
        np.copyto(mixtures, _exp_dirichlet_expectation(doc_weights), where=is_active)
        is_active &= np.abs(doc_weights - prev_weights).sum(
            axis=0
        ) > _CONVERGENCE_TOLERANCE * len(doc_weights)

    converged = np.flatnonzero(~is_active)
    unconverged = np.flatnonzero(is_active)
    word_ids, scale = (
        values.take(converged, axis=1)
        for values in (block.slots, block.draws / _likelihoods(token_weights, mixtures))
    )
    for topic_stats, proportions in zip(stats, mixtures.take(converged, axis=1)):
        np.add.at(topic_stats, word_ids.ravel(), (proportions * scale).ravel())
    return _Block(
        *(
            values.take(unconverged, axis=-1)
            for values in (block.slots, block.draws, doc_weights)
        )
    )


def _likelihoods(token_weights: np.ndarray, mixtures: np.ndarray) -> np.ndarray:
    """Return each token's likelihood under its document's mixture. Weight axes are (topic, position, document)."""
    return np.einsum("tpd,td->pd", token_weights, mixtures) + _EPSILON


def _exp_dirichlet_expectation(weights: np.ndarray) -> np.ndarray:
    """Return the geometric means of each column's Dirichlet distribution: exp(digamma(weight) - digamma(total))."""
    exp_digammas = _exp_digamma(np.vstack([weights, weights.sum(axis=0)]))
    return exp_digammas[:-1] / exp_digammas[-1]


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute exp(digamma(x)) from the asymptotic series at x + 6, where it is accurate. Dominates iteration time."""
    shifted_x = x + 6
    term = 1 / np.square(shifted_x)
    exponent = term * _DIGAMMA_SERIES[0]
    for coefficient in _DIGAMMA_SERIES[1:]:
        exponent += coefficient
        exponent *= term
    exponent -= np.divide(0.5, shifted_x, out=term)
    # Undo the shift with the digamma recurrence: subtract 1/x + ... + 1/(x + 5), combined into three pairs.
    numerator, product = 2 * x + 5, x * (x + 5)
    for offset in (0, 4, 6):
        exponent -= np.divide(numerator, np.add(product, offset, out=term), out=term)
    # Match MLlib, which applies the model: its digamma is low by 1 / (60 y^4), where y is x incremented until y >= 49.
    np.subtract(x, np.floor(x, out=term), out=term)
    np.maximum(x, np.add(term, 49, out=term), out=term)
    exponent -= np.divide(
        1 / 60, np.square(np.square(term, out=term), out=term), out=term
    )
    return np.multiply(shifted_x, np.exp(exponent, out=exponent), out=shifted_x)
