"""Detect benchmark contamination from matched token windows, using only DataFrame functions.

Each match is one row: the document's ``row_key``, the window's columns (see ``Reading.describe``), the matched ``item``
window, and a ``binding`` flag for whether that window's slot values must be substituted consistently. A page containing
a whole benchmark has millions of matches, so they are sorted, which can spill to disk, and never collected into a list.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    first,
    get,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from buyerlens.llm.documents import ROW_KEY
from buyerlens.llm.templates import KIND_MASK, NUMBER

# Maximum fraction of conflicting slots. A number can repeat by coincidence and then be replaced in only one position.
MAX_CONFLICT_RATIO = 0.2

_ALIGNMENT_KEYS = [ROW_KEY, "alignment"]


def summarize_leaks(matches: DataFrame, min_passage_length: int) -> DataFrame:
    """Return ``leaked_tokens``, the ``reparameterised`` flag and ``item_ids`` for each contaminated ``row_key``."""
    stop = (col("place") + size("fillings")).alias("stop")
    span_cols = [
        ROW_KEY,
        "verbatim",
        "place",
        stop,
        "start",
        "end",
        "item.tokens",
        "item.item_id",
    ]
    leaks = _filter_by_passage_length(
        _filter_consistent_alignments(matches).select(span_cols).repartition(ROW_KEY),
        min_passage_length,
    )

    preceding_window = _preceding_rows(
        Window.partitionBy(ROW_KEY).orderBy("start", desc("verbatim"))
    )
    verbatim_end = F.max(when(col("verbatim"), col("passage_end"))).over(
        preceding_window
    )
    is_changed = ~col("verbatim") & (col("end") > coalesce(verbatim_end, lit(0)))
    new_tokens = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_window)), lit(0)
    )
    leaked_item_id = when(col("verbatim") | col("changed"), col("item_id"))
    return (
        leaks.withColumns({"changed": is_changed, "new_tokens": new_tokens})
        .groupBy(ROW_KEY)
        .agg(
            F.sum("new_tokens").alias("leaked_tokens"),
            bool_or("changed").alias("reparameterised"),
            sort_array(collect_set(leaked_item_id)).alias("item_ids"),
        )
    )


def _filter_consistent_alignments(matches: DataFrame) -> DataFrame:
    """Keep matches whose alignment maps the item's slot values consistently to the document's.

    Repeated values must have the same replacement, and distinct names or units must remain distinct.
    Conflicts are tolerated up to ``MAX_CONFLICT_RATIO``.
    """
    shift = (col("place") - col("item.place")).alias("shift")
    aligned = matches.withColumn("alignment", struct("verbatim", "item.item_id", shift))
    slot_values = posexplode("fillings").alias("step", "found")
    slots = (
        aligned.filter("binding and not verbatim")
        .select("*", slot_values)
        .filter(col("found") != 0)
    )
    original = get("item.fillings", "step").alias("original")
    slots = slots.select(
        *_ALIGNMENT_KEYS, (col("place") + col("step")).alias("slot"), original, "found"
    )
    slots = slots.repartition(ROW_KEY).distinct()

    def differs_from_first(value_col: str, key_col: str) -> Column:
        return col(value_col) != first(value_col).over(
            Window.partitionBy(*_ALIGNMENT_KEYS, key_col).orderBy("slot")
        )

    is_number = col("original").bitwiseAND(KIND_MASK) == NUMBER
    flagged_slots = slots.withColumn(
        "conflict",
        differs_from_first("found", "original")
        | ~is_number & differs_from_first("original", "found"),
    )
    is_inconsistent = (count_if("conflict") > MAX_CONFLICT_RATIO * count("*")).alias(
        "jumbled"
    )
    return aligned.join(
        flagged_slots.groupBy(_ALIGNMENT_KEYS).agg(is_inconsistent).filter("jumbled"),
        _ALIGNMENT_KEYS,
        "left_anti",
    )


def _filter_by_passage_length(spans: DataFrame, min_passage_length: int) -> DataFrame:
    """Group overlapping or adjacent spans into passages per match type and keep those long enough to be a leak."""
    position_window = Window.partitionBy(ROW_KEY, "verbatim").orderBy("place")
    is_passage_start = col("place") > F.max("stop").over(
        _preceding_rows(position_window)
    )
    with_passage_ids = spans.withColumn("opens", is_passage_start).withColumn(
        "passage", count_if("opens").over(position_window)
    )
    passage_window = Window.partitionBy(ROW_KEY, "verbatim", "passage")
    passage_length = F.max("stop").over(passage_window) - F.min("place").over(
        passage_window
    )
    meets_min_length = passage_length >= least(
        lit(min_passage_length), F.min("tokens").over(passage_window)
    )
    return with_passage_ids.withColumns(
        {"is_long": meets_min_length, "passage_end": F.max("end").over(passage_window)}
    ).filter("is_long")


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
