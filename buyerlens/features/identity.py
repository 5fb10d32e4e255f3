"""Identity resolution for person IDs that were exported with the same ``customer_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from buyerlens.operators.cleaning import drop_null_keys
from buyerlens.operators.components import connected_components
from buyerlens.operators.joins import lookup_join
from buyerlens.tables import PERSON_ID


def identity_resolution(customers: DataFrame) -> DataFrame:
    """Map each person ID to the smallest ID in its connected component and the size of that component.

    ``customers`` holds the typed rows before deduplication. Each person ID is linked only to the
    smallest one with the same ``customer_id``, which gives the same components as linking every pair.
    """
    id_pairs = drop_null_keys(customers, ["customer_id", PERSON_ID]).select(
        "customer_id", PERSON_ID
    )
    id_bounds = id_pairs.groupBy("customer_id").agg(
        F.min(PERSON_ID).alias("first_id"), F.max(PERSON_ID).alias("last_id")
    )
    edges = lookup_join(
        id_pairs, id_bounds.filter("first_id <> last_id"), "customer_id"
    ).select(PERSON_ID, "first_id")
    components = connected_components(edges).withColumnRenamed("node", PERSON_ID)
    person_ids = drop_null_keys(customers, [PERSON_ID]).select(PERSON_ID).distinct()
    return person_ids.join(components, PERSON_ID, "left").select(
        PERSON_ID,
        coalesce("smallest", PERSON_ID).alias("master_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )
