"""Host-level quality filtering using only built-in DataFrame functions.

Pages from a mostly low-quality site are unreliable even if they pass the rules, so failures are aggregated per host.
Rates from small samples are noisy, so each is shrunk towards a beta prior fitted to all hosts (empirical Bayes). A
host is rejected only if its smoothed failure rate still exceeds the threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    var_pop,
    when,
)

from buyerlens.functions.columns import ColumnOrName, any_of, column, named
from buyerlens.llm.documents import DOC_ID, TEXT, doc_id, sanitize_text
from buyerlens.llm.storage import materialize
from buyerlens.operators.joins import join_group_aggregates, lookup_join

HOST = "host"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ANY_RULE = "any_rule"

# Bounds on the prior's weight, in documents. Uncapped, the prior would dominate the data if all hosts were similar.
PRIOR_WEIGHT_BOUNDS = (2.0, 200.0)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def quality_rules() -> dict[str, Column]:
    """Return each rule's failure condition. The length, symbol and line thresholds are from Rae et al., 2021."""
    return {
        "too_short": col("n_words") < 50,
        "repetitive": 100 * col("n_repeat_words") > 50 * col("n_words"),
        "symbol_heavy": 100 * col("n_symbols") > 10 * col("n_words"),
        "repeated_lines": 100 * col("n_dup_lines") > 30 * col("n_lines"),
    }


def extract_host(url: ColumnOrName) -> Column:
    """Extract a URL's lowercase host without a leading ``www.`` or ``m.``, or null if it has no host."""
    return regexp_replace(
        lower(try_parse_url(column(url), lit("HOST"))), r"^(www|m)\.(?=.*\.)", ""
    )


def evaluate_quality_by_host(
    docs: DataFrame, host: ColumnOrName = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Evaluate the quality rules for each document and each host.

    Returns one row per input row with ``doc_id``, ``host``, the counts from ``measure_documents``, a flag for each of
    the ``quality_rules``, ``host_rate`` (the host's smoothed rate of documents failing any rule), ``host_rejected``
    (whether that exceeds ``max_failure_rate``), and ``kept`` (whether both the document and its host pass).

    Null text has no words and fails as too short. Documents with a null host have no host rate and are evaluated
    individually. Duplicate rows are each counted. IDs pass through, and other columns are ignored. Values exactly at a
    threshold pass. Texts are never truncated, and empty input returns no rows.
    """
    checked = materialize(measure_documents(docs, host)).withColumns(quality_rules())
    host_rates = estimate_host_failure_rates(checked).select(
        HOST, col(f"{ANY_RULE}_rate").alias("host_rate")
    )
    host_rejected = coalesce(col("host_rate") > max_failure_rate, lit(False))
    result = lookup_join(checked, host_rates, HOST, "left").withColumn(
        "host_rejected", host_rejected
    )
    return result.select(
        *checked.columns,
        "host_rate",
        "host_rejected",
        (~host_rejected & ~_fails_any_rule()).alias("kept"),
    )


def measure_documents(docs: DataFrame, host: ColumnOrName = "source") -> DataFrame:
    """Return ``doc_id``, ``host`` and the following counts for each row. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars``: words, and the code points they contain;
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """
    tokenized = docs.select(doc_id(), column(host).alias(HOST), sanitize_text()).select(
        DOC_ID,
        HOST,
        regexp_extract_all(TEXT, lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(split(TEXT, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(TEXT, lit("[#*$%&|<>]")).alias("n_symbols"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_trigram_words(col("triples")),
    }
    count_cols = named({name: count.cast("long") for name, count in counts.items()})
    return tokenized.withColumn("triples", _sorted_trigrams(col("words"))).select(
        DOC_ID, HOST, *count_cols
    )


def estimate_host_failure_rates(checked: DataFrame) -> DataFrame:
    """Return each host's ``documents`` count and posterior mean ``<rule>_rate`` for each rule and for ``any_rule``."""
    failures = {name: col(name) for name in quality_rules()} | {
        ANY_RULE: _fails_any_rule()
    }
    counts = named({name: count_if(failed) for name, failed in failures.items()})
    hosts = (
        checked.filter(col(HOST).isNotNull())
        .groupBy(HOST)
        .agg(F.count("*").alias("documents"), *counts)
    )
    priors = hosts.agg(
        *named(
            {
                f"{name}_prior": _fit_beta_prior(col(name), col("documents"))
                for name in failures
            }
        )
    )

    def posterior_mean(name: str) -> Column:
        prior = col(f"{name}_prior")
        return (col(name) + prior["weight"] * prior["mean"]) / (
            col("documents") + prior["weight"]
        )

    return join_group_aggregates(hosts, priors).select(
        HOST, "documents", *named({f"{n}_rate": posterior_mean(n) for n in failures})
    )


def _fails_any_rule() -> Column:
    return any_of(map(col, quality_rules()))


def _fit_beta_prior(num_failures: Column, num_docs: Column) -> Column:
    """Estimate the beta prior's ``mean`` and ``weight`` (alpha + beta) by the method of moments.

    The variance of the true rates is the variance of the observed rates minus the sampling variance.
    """
    mean = avg(num_failures / num_docs)
    sampling_factor = avg(1 / num_docs)
    between_host_var = (
        var_pop(num_failures / num_docs) - mean * (1 - mean) * sampling_factor
    )
    weight = when(
        between_host_var > 1e-12,
        mean * (1 - mean) * (1 - sampling_factor) / between_host_var - 1,
    )
    min_weight, max_weight = map(lit, PRIOR_WEIGHT_BOUNDS)
    return struct(
        mean.alias("mean"),
        greatest(least(weight, max_weight), min_weight).alias("weight"),
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their positions, sorted so duplicates are adjacent, or null if fewer than two."""
    num_trigrams = size(words) - 2
    shifted = [
        F.slice(words, start, num_trigrams).alias(name)
        for start, name in enumerate("abc", 1)
    ]
    return when(
        num_trigrams >= 2,
        sort_array(arrays_zip(*shifted, sequence(lit(1), num_trigrams).alias("place"))),
    )


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    def equals_previous(i: Column) -> Column:
        current, previous = trigrams[i], trigrams[i - 1]
        return (
            (current["c"] == previous["c"])
            & (current["b"] == previous["b"])
            & (current["a"] == previous["a"])
        )

    def word_positions(i: Column) -> Column:
        return array(
            *(
                trigrams[i - lag]["place"] + shift
                for lag in (0, 1)
                for shift in range(3)
            )
        )

    repeat_indices = F.filter(sequence(lit(1), size(trigrams) - 1), equals_previous)
    return when(trigrams.isNull(), 0).otherwise(
        size(array_distinct(flatten(transform(repeat_indices, word_positions))))
    )
