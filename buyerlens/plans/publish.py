"""Validate a new feature table before publishing it, and keep the last good version if validation fails."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, expr, isnull

from buyerlens.quality.declared import NON_NEGATIVE
from buyerlens.sources.keyed_table import KeyedTable
from buyerlens.sources.parquet import parquet_sink
from buyerlens.sources.scratch import checkpoint
from buyerlens.sources.warehouse import PUBLISHED, Warehouse
from buyerlens.tables import PERSON_ID, STATE


class PublishDecision(NamedTuple):
    candidate_rows: int
    violating_rows: int
    published: bool


def is_invalid() -> Column:
    """Return whether a feature row has a null person ID or state, or negative spend or recency. Never null."""
    return (
        isnull(PERSON_ID) | isnull(STATE) | expr(NON_NEGATIVE.violation)
    ).eqNullSafe(True)


def publish_if_valid(
    candidate: DataFrame, target: KeyedTable, quarantine_path: str
) -> PublishDecision:
    """Overwrite ``target`` with the candidate if the candidate is non-empty and has no invalid rows.

    ``quarantine_path`` is overwritten with the invalid rows. The candidate is checkpointed, so the
    published rows are exactly the rows that were validated.
    """
    candidate = checkpoint(candidate)
    row_count, invalid_count = candidate.agg(count("*"), count_if(is_invalid())).first()
    parquet_sink(candidate.filter(is_invalid()), quarantine_path)
    accepted = row_count > 0 and invalid_count == 0
    if accepted:
        target.replace(candidate)
    return PublishDecision(row_count, invalid_count, accepted)


def publish_features(warehouse: Warehouse, candidate: DataFrame) -> PublishDecision:
    """Publish a feature table to the warehouse's ``published`` directory if it passes validation."""
    target = KeyedTable(
        warehouse.spark,
        warehouse.path(PUBLISHED, "customer_360"),
        [PERSON_ID],
        candidate.schema,
    )
    return publish_if_valid(candidate, target, warehouse.path(PUBLISHED, "quarantine"))
