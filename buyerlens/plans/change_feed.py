"""Change data feed between two versions of the feature table, so replicas can sync without a full reload."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, struct, when

from buyerlens.features.store import FEATURE_COLUMNS
from buyerlens.functions.columns import first_match
from buyerlens.functions.money import Amount
from buyerlens.sources.keyed_table import KeyedTable
from buyerlens.tables import PERSON_ID


def feature_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per inserted, deleted or updated person, including the null person ID.

    Each row has the ``change_type``, the ``changed_columns``, the old and new segments, the change in spend and,
    except for deletes, the full ``new_row``. A missing row is treated as all nulls.
    """
    before, after = (
        df.select(struct("*").alias(name))
        for name, df in (("old_row", old_df), ("new_row", new_df))
    )
    old_row = col("old_row")
    new_row = col("new_row")
    changed_cols = [
        when(~old_row[name].eqNullSafe(new_row[name]), name)
        for name in FEATURE_COLUMNS
        if name != PERSON_ID
    ]
    spend_delta = (
        Amount.of(new_row["monetary"]).or_zero()
        - Amount.of(old_row["monetary"]).or_zero()
    )
    changes = before.join(
        after, old_row[PERSON_ID].eqNullSafe(new_row[PERSON_ID]), "full"
    ).select(
        coalesce(new_row[PERSON_ID], old_row[PERSON_ID]).alias(PERSON_ID),
        first_match(
            {"insert": old_row.isNull(), "delete": new_row.isNull()}, otherwise="update"
        ).alias("change_type"),
        array_compact(array(*changed_cols)).alias("changed_columns"),
        old_row["rfm_segment"].alias("old_segment"),
        new_row["rfm_segment"].alias("new_segment"),
        spend_delta.double().alias("monetary_change"),
        new_row,
    )
    return changes.filter("change_type <> 'update' OR size(changed_columns) > 0")


def apply_changes(replica: KeyedTable, changes: DataFrame) -> None:
    """Apply the change feed to a replica of the old version."""
    updates = changes.select(
        col("new_row").dropFields(PERSON_ID).alias("features"), PERSON_ID, "change_type"
    )
    replica.upsert(
        updates.select("features.*", PERSON_ID, "change_type"),
        delete_where=col("change_type") == "delete",
    )
