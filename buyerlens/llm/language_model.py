"""Scores texts with an n-gram language model trained on the corpus, to distinguish fluent text from noise.

The model is unpruned, so it grows with the corpus and does not fit on a single machine. Each block of documents fetches
the counts for its own n-grams only, then builds and traverses that part of the backoff automaton. Orders are counted
from highest to lowest: in the next pass, the block credited with an n-gram reports it as one distinct continuation of
its context. N-grams are compared by 64-bit hashes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from buyerlens.llm.arrays import counts_to_offsets, ranges, segment_sums, window_hashes
from buyerlens.llm.backoff_automaton import BackoffAutomaton, NgramTable
from buyerlens.llm.blocks import (
    BLOCK_BYTES,
    FAN_OUT,
    Block,
    BlockTotals,
    partition_into_blocks,
    read_totals,
)
from buyerlens.llm.documents import DOC_ID, TEXT, doc_id, sanitize_text
from buyerlens.llm.words import hash_strings, split_words
from buyerlens.operators.joins import union_all

# Terminates each text and is the context for the next text's first word. Words are never empty, so it cannot collide.
_END_TOKEN = ""

_BLOCK_SCHEMA = f"{DOC_ID} array<long>, trained array<boolean>, n_tokens array<long>, vocabulary binary, codes binary"
_SCORE_SCHEMA = f"{DOC_ID} long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_texts(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    discount: float = 0.75,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train an n-gram model on the documents where ``training`` is true, then score all documents.

    Each text is tokenized into ASCII-lowercased words followed by an end token. Returns, for each input row:

    - ``doc_id``, and ``trained``: whether the row was used for training (false where ``training`` is null);
    - ``n_tokens`` and ``n_known``: the text's token count, and how many of those tokens occur in the training set;
    - ``train_tokens``: the total token count of the training set;
    - ``base_score``: the text's log10 probability under a unigram model with add-one smoothing;
    - ``score``: its log10 probability under the model of the given ``order``, which backs off to the unigram model.

    A null or empty text consists of the end token only. Duplicate rows are counted and scored separately. Ids are only
    passed through, and other columns are ignored. Both scores are 0 if the training set is empty. Texts are never
    truncated, and empty input returns no rows. ``block_bytes`` and ``fan_out`` (see ``blocks``) don't affect results.
    """
    if order < 1 or not 0 < discount < 1:
        raise ValueError("order must be at least 1, and discount between 0 and 1")
    prepared_docs = docs.select(
        doc_id(), sanitize_text(), training.eqNullSafe(True).alias("trained")
    )
    blocks = partition_into_blocks(
        prepared_docs, _tokenize, _BLOCK_SCHEMA, block_bytes, fan_out
    )
    totals: list[DataFrame] = []
    for length in range(order, 0, -1):
        counts = blocks.tally(
            partial(_count_ngrams, length), totals[-1] if totals else None
        )
        totals.append(counts.withColumn("length", lit(length)))
    n_tokens, vocab_size = totals[-1].agg(F.sum("amount"), F.sum("credited")).first()
    return blocks.apply(
        partial(_score_block, order, discount, n_tokens or 0, vocab_size or 0),
        union_all(totals),
        _SCORE_SCHEMA,
    )


def _tokenize(documents: pa.Table) -> dict[str, pa.Array | bytes]:
    """Encode a block as one stream of token ids, starting with an end token. Ids are assigned in hash order."""
    words = split_words(pc.ascii_lower(documents[TEXT].combine_chunks()))
    hashes = np.append(
        hash_strings(words.vocabulary), hash_strings(pa.array([_END_TOKEN]))
    )
    vocabulary, token_ids = np.unique(hashes, return_inverse=True)
    return {
        DOC_ID: documents[DOC_ID].combine_chunks(),
        "trained": documents["trained"].combine_chunks(),
        "n_tokens": pa.array(words.counts + 1),
        "vocabulary": vocabulary.tobytes(),
        "codes": np.insert(token_ids[words.codes], words.offsets, token_ids[-1])
        .astype(np.int32)
        .tobytes(),
    }


class _TokenStream:
    """The deserialized token stream of a stored block."""

    def __init__(self, block: Block):
        self.vocabulary = np.frombuffer(block["vocabulary"].as_buffer(), np.uint64)
        self.codes = np.frombuffer(block["codes"].as_buffer(), np.int32)
        self.counts = block["n_tokens"].values.to_numpy()
        is_training = block["trained"].values.to_numpy(zero_copy_only=False)
        self.trained = np.append(False, np.repeat(is_training, self.counts))
        self._longest = np.append(1, ranges(2, self.counts))

    def grams(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index the distinct n-grams of the given length.

        Returns their sorted hashes, the end position of one occurrence of each, and the id of the n-gram ending at
        each stream position (-1 if none).
        """
        positions = np.flatnonzero(self._longest >= length)
        if length == 1:
            keys, inverse = self.vocabulary, self.codes
        else:
            hashes = window_hashes(self.vocabulary[self.codes], length)[
                positions - (length - 1)
            ]
            keys, inverse = np.unique(hashes, return_inverse=True)
        ends = np.empty(len(keys), np.int64)
        ngram_ids = np.full(len(self.codes), -1, np.int32)
        ends[inverse], ngram_ids[positions] = positions, inverse
        return keys, ends, ngram_ids


def _read_ngram_totals(answers: pa.Table, length: int) -> BlockTotals:
    return read_totals(answers.filter(pc.equal(answers["length"], length)), kinds=2)


def _count_ngrams(
    length: int, block: Block, longer: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's n-gram hashes, their counts in its training texts, and the continuations credited to it."""
    stream = _TokenStream(block)
    keys, _, ngram_ids = stream.grams(length)
    counts = np.bincount(
        ngram_ids[stream.trained & (ngram_ids >= 0)], minlength=len(keys)
    )
    if not longer.num_rows:
        return keys, counts, np.zeros_like(counts)
    _, ends, _ = stream.grams(length + 1)
    context_ids = ngram_ids[ends[_read_ngram_totals(longer, length + 1).credited] - 1]
    return keys, counts, np.bincount(context_ids, minlength=len(keys))


def _score_block(
    order: int,
    discount: float,
    tokens: int,
    words: int,
    block: Block,
    answers: pa.Table,
) -> pa.Table:
    stream, ngram_tables = _TokenStream(block), []
    prev_ids = np.zeros(len(stream.codes), np.int32)
    for length in range(1, order + 1):
        _, ends, ngram_ids = stream.grams(length)
        counts, continuations = _read_ngram_totals(answers, length).sums
        ngram_tables.append(
            NgramTable(
                prev_ids[ends - 1],
                stream.codes[ends],
                prev_ids[ends],
                counts,
                continuations,
            )
        )
        prev_ids = ngram_ids

    unigram_counts = ngram_tables[0].count
    unigram_probs = (unigram_counts + 1) / (tokens + words + 1)
    log_probs = BackoffAutomaton(ngram_tables, unigram_probs, discount).traverse(
        stream.codes
    )
    token_ids = stream.codes[1:]
    offsets = counts_to_offsets(stream.counts)
    return pa.table(
        {
            DOC_ID: block[DOC_ID].values,
            "trained": block["trained"].values,
            "n_tokens": stream.counts,
            "n_known": segment_sums((unigram_counts > 0)[token_ids], offsets),
            "train_tokens": np.full(len(stream.counts), tokens),
            "base_score": np.add.reduceat(
                np.log10(unigram_probs)[token_ids], offsets[:-1]
            ),
            "score": np.add.reduceat(log_probs[1:], offsets[:-1]),
        }
    )
