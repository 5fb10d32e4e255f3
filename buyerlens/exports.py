"""Read a folder of raw Parquet exports and derive the tables that most queries share."""

from pyspark.sql import DataFrame, SparkSession

from buyerlens.errors import SourceFileError
from buyerlens.features import rfm, staging, store
from buyerlens.operators.cleaning import clean_table, type_table
from buyerlens.operators.dedup import Dedup, dedup_by_key
from buyerlens.session import configure, in_parallel
from buyerlens.sources.csv_files import csv_sink
from buyerlens.sources.csv_text import LANDING_SCHEMA
from buyerlens.sources.files import HadoopFileSystem
from buyerlens.sources.scratch import create_scratch_folder
from buyerlens.sources.warehouse import (
    SILVER,
    SILVER_STATUS_PATH,
    require_audited_silver,
)
from buyerlens.tables import (
    CUSTOMERS,
    ITEMS,
    REVIEW_MESSAGE,
    ORDERS,
    PAYMENTS,
    PURCHASED_AT,
    REVIEWS,
    TABLE_KEYS,
    TABLES,
    TableSpec,
)


class Exports:
    """The ``raw_<table>.parquet`` and ``landing_files.parquet`` tables of one folder.

    The folder may also be a warehouse. The five clean tables are then read from Silver, so that many
    reports can run without cleaning the exports again each time. Otherwise ``dedup`` drops their repeats.
    """

    def __init__(self, spark: SparkSession, folder: str, dedup: Dedup = dedup_by_key):
        self.spark = configure(spark)
        self.folder = folder
        self._dedup = dedup
        self._files = HadoopFileSystem(spark)
        self._has_silver = self._files.exists(f"{folder}/{SILVER_STATUS_PATH}")

    def _path(self, table: str) -> str:
        path = f"{self.folder}/{table}.parquet"
        if not self._files.exists(path):
            raise SourceFileError(f"{path} is missing")
        return path

    def delivered(self, spec: TableSpec) -> DataFrame:
        """Read an export with its source schema."""
        return self.spark.read.parquet(self._path(f"raw_{spec.name}"))

    def raw(self, spec: TableSpec) -> DataFrame:
        """Read an export with the raw schema declared in its spec."""
        return self.spark.read.schema(spec.raw_schema).parquet(
            self._path(f"raw_{spec.name}")
        )

    def landing_files(self) -> DataFrame:
        """Read the landed CSV files, one row per file."""
        return self.spark.read.schema(LANDING_SCHEMA).parquet(
            self._path("landing_files")
        )

    def as_csv(self) -> str:
        """Write the five exports unchanged to a CSV source folder for the ingest jobs, and return its path."""
        source_folder = create_scratch_folder(self.spark, "csv")

        def write_csv(spec: TableSpec) -> DataFrame:
            return csv_sink(
                self.delivered(spec),
                f"{source_folder}/{spec.name}.csv",
                compressed=True,
            )

        in_parallel(self.spark, write_csv, TABLES)
        return source_folder

    def typed(self, spec: TableSpec) -> DataFrame:
        """Return all rows of an export, with values trimmed, case-normalized and cast to their types."""
        return type_table(self.raw(spec), spec)

    def clean(self, spec: TableSpec, *required_columns: str) -> DataFrame:
        """Return one valid row per key. Pass ``required_columns`` to prune the columns that come after them."""
        spec = spec.narrowed(*required_columns) if required_columns else spec
        if self._has_silver and spec.name in TABLE_KEYS:
            require_audited_silver(self.spark, self.folder)
            return self.spark.read.schema(spec.schema).parquet(
                f"{self.folder}/{SILVER}/{spec.name}"
            )
        return clean_table(self.raw(spec), spec, self._dedup)

    def feature_inputs(self) -> dict[str, DataFrame]:
        """Return the five cleaned tables by name, pruned to what the feature table and its data tests read."""
        return {
            CUSTOMERS.name: self.clean(CUSTOMERS),
            ORDERS.name: self.clean(ORDERS, PURCHASED_AT),
            ITEMS.name: self.clean(ITEMS),
            PAYMENTS.name: self.clean(PAYMENTS),
            REVIEWS.name: self.clean(REVIEWS, REVIEW_MESSAGE),
        }

    def valid_orders(self, *extra_columns: str) -> DataFrame:
        """Return ``stg_orders`` with any ``extra_columns`` from the orders table."""
        return staging.stg_orders(
            self.clean(ORDERS, PURCHASED_AT, *extra_columns),
            self.clean(CUSTOMERS),
            extra_columns,
        )

    def valued_orders(self) -> DataFrame:
        """Return valid orders with their ``payment_count`` and exact ``order_value``."""
        return rfm.valued_orders(
            self.clean(ORDERS, PURCHASED_AT),
            self.clean(CUSTOMERS),
            self.clean(PAYMENTS),
        )

    def purchases(self) -> DataFrame:
        """Return valid orders that have a person ID and a purchase timestamp."""
        return staging.purchases(self.valid_orders())

    def valued_purchases(self) -> DataFrame:
        """Return the ``valued_orders`` that have a person ID and a purchase timestamp."""
        return staging.purchases(self.valued_orders())

    def features(self, *columns: str) -> DataFrame:
        """Return the given columns of ``customer_360``, computing only what they depend on."""
        return store.finalize_features(
            store.build_base_features(self.feature_inputs()), columns
        )
