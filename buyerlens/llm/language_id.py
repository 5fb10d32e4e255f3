"""Language identification using one character n-gram Bloom filter per language, bit-sliced into a single table.

Each lookup returns a bitmask of the languages that contain the n-gram. A text's hits are counted per language and
corrected for the expected false positives, and the language with the highest score is predicted.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, greatest, lit

from buyerlens.llm import arrays
from buyerlens.llm.bloom import (
    MAX_FILTER_BYTES,
    SlicedBloomFilter,
    build_bloom_filter,
    slice_bits,
)
from buyerlens.llm.documents import (
    DOC_ID,
    TEXT,
    doc_id,
    map_text_batches,
    apply_text_udf,
    sanitize_text,
)
from buyerlens.llm.storage import materialize
from buyerlens.llm.words import split_tokens
from buyerlens.sources.summaries import create_summary_df

LANG = "lang"
UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 3, 4)

_WORD_PATTERN = r"\pL[\pL\pM]*"
_WORD_BOUNDARY = ord(" ")


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, ordered by descending training data size. This order also breaks ties."""

    languages: tuple[str, ...]
    grams: SlicedBloomFilter
    false_positive_rates: tuple[float, ...]

    def identify(self, texts: pa.Array) -> pa.Array:
        words = split_tokens(texts, _WORD_PATTERN)
        keys, word_ids = _hash_ngrams(words.vocabulary)
        masks = self.grams.masks(keys)

        def count_per_text(codes: np.ndarray) -> np.ndarray:
            return arrays.segment_sums(
                np.bincount(codes, minlength=len(words.vocabulary))[words.codes],
                words.offsets,
            )

        totals = count_per_text(word_ids)
        best_langs = np.full(len(texts), len(self.languages))
        best_scores = np.full(len(texts), -np.inf)
        for lang_idx, fp_rate in enumerate(self.false_positive_rates):
            hits = count_per_text(word_ids[slice_bits(masks, lang_idx).view(bool)])
            scores = (hits / np.maximum(totals, 1) - fp_rate) / max(1 - fp_rate, 1e-9)
            is_better = (scores > best_scores) & (totals > 0)
            best_langs[is_better], best_scores[is_better] = lang_idx, scores[is_better]
        labels = pa.array([*self.languages, UNDETERMINED])
        return arrays.struct_array(
            lang_pred=labels.take(best_langs), score=best_scores.clip(0, 1)
        )


def fit_language_filters(
    docs: DataFrame,
    min_rate: float = 2e-6,
    min_relative_rate: float = 0.2,
    address_bits: int = 22,
) -> LanguageFilters:
    """Fit the filters on the ``text`` and ``lang`` columns, ignoring documents with a null ``lang`` or no letters.

    In a large corpus, every language contains quotations from other languages. An n-gram is therefore added to a filter
    only if its relative frequency in that language is at least ``min_rate``, and at least ``min_relative_rate`` times
    its highest frequency in any language. The first threshold also bounds the load of each 2^``address_bits``-bit
    filter. The default size supports up to 256 languages; exceeding that raises an error.
    """
    labelled = docs.select(
        col(LANG).cast("string").alias(LANG), sanitize_text()
    ).filter(col(LANG).isNotNull())
    counts = map_text_batches(
        labelled, _count_ngrams, f"{LANG} string, key long, count long"
    )
    counts = materialize(counts.groupBy(LANG, "key").agg(F.sum("count").alias("count")))

    capacity = 8 * MAX_FILTER_BYTES >> address_bits
    totals = (
        counts.groupBy(LANG)
        .agg(F.sum("count").alias("total"))
        .orderBy(desc("total"), LANG)
        .take(capacity + 1)
    )
    language_rows = [
        (lang, total, lang_idx) for lang_idx, (lang, total) in enumerate(totals)
    ]
    languages = create_summary_df(
        docs.sparkSession, language_rows, f"{LANG} string, total long, slice int"
    )
    rate = col("count") / col("total")
    rates = counts.join(broadcast(languages), LANG).withColumn(
        "highest", F.max(rate).over(Window.partitionBy("key"))
    )
    frequent_ngrams = rates.filter(
        rate >= greatest(lit(min_rate), min_relative_rate * col("highest"))
    )
    bloom_filter = build_bloom_filter(frequent_ngrams, len(totals), address_bits)
    fp_rates = tuple(map(bloom_filter.false_positive_rate, range(len(totals))))
    return LanguageFilters(tuple(lang for lang, _ in totals), bloom_filter, fp_rates)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict the language of each document.

    Returns ``doc_id``, ``lang_pred`` and ``score`` (the fraction of n-grams found in that language) for each input row.

    Predictions depend only on the text. Null texts and texts without letters get ``und`` and a score of 0, as do all
    texts if no language was fitted. Null and duplicate ids pass through; other columns are ignored. Ties go to the
    language with more training data. Texts are never truncated, and empty input returns no rows.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    prediction = apply_text_udf(
        lambda texts: broadcast_filters.value.identify(texts),
        "lang_pred string, score double",
    )
    return docs.select(doc_id(), prediction.alias("verdict")).select(
        DOC_ID, "verdict.*"
    )


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the character n-gram hashes of the lowercased, space-padded words, and each n-gram's word index."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(words).cast(pa.string()), " ", ""
    )
    code_points = np.frombuffer(
        arrays.strings_to_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    word_ids = arrays.owners(pc.utf8_length(padded).to_numpy())
    keys, ngram_word_ids = [], []
    for length in NGRAM_LENGTHS:
        hashes = arrays.window_hashes(code_points, length)
        in_word = (
            code_points != _WORD_BOUNDARY
            if length == 1
            else word_ids[: len(hashes)] == word_ids[length - 1 :]
        )
        keys.append(hashes[in_word])
        ngram_word_ids.append(word_ids[: len(hashes)][in_word])
    return np.concatenate(keys), np.concatenate(ngram_word_ids)


def _count_ngrams(batch: pa.RecordBatch) -> pa.Table:
    tables = []
    for lang in batch[LANG].unique():
        words = split_tokens(
            batch[TEXT].filter(pc.equal(batch[LANG], lang)), _WORD_PATTERN
        )
        keys, word_ids = _hash_ngrams(words.vocabulary)
        encoded = pa.array(keys.view(np.int64)).dictionary_encode()
        counts = np.bincount(
            encoded.indices.to_numpy(), np.bincount(words.codes)[word_ids]
        ).astype(np.int64)
        tables.append(
            pa.table(
                {
                    LANG: pa.repeat(lang, len(counts)),
                    "key": encoded.dictionary,
                    "count": counts,
                }
            )
        )
    return pa.concat_tables(tables)
