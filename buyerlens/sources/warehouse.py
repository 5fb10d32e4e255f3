"""Catalog table helpers and the Bronze, Silver and Gold warehouse layers."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from buyerlens.errors import IncompleteInputError, NamespaceConflictError
from buyerlens.functions.columns import quoted
from buyerlens.session import configure
from buyerlens.sources.files import HadoopFileSystem
from buyerlens.sources.parquet import read_parquet, create_parquet_writer
from buyerlens.sources.scratch import create_scratch_folder

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"

# Additional folders for table copies updated between refreshes, and for the last feature table to pass validation.
LIVE, PUBLISHED = "live", "published"

# Folders for staged table versions awaiting promotion, and for job run logs.
STAGING, LOGS = "staging", "logs"

# The five Silver tables cannot be replaced atomically, so a marker file records whether they are consistent.
SILVER_STATUS_PATH = f"{SILVER}/_STATUS"
LOADING, AUDITED = "loading", "audited"

# This marker file identifies the last full load, which overwrote all earlier merges into Silver.
SILVER_LOAD_PATH = f"{SILVER}/_LOAD"


def require_audited_silver(spark: SparkSession, root: str) -> None:
    """Raise unless the last Silver load under ``root`` completed and passed its audit."""
    if HadoopFileSystem(spark).read_note(f"{root}/{SILVER_STATUS_PATH}") != AUDITED:
        raise IncompleteInputError(
            f"{root}/{SILVER} holds no finished and audited load"
        )


def table_scan(
    spark: SparkSession, table_name: str, path: str | None = None
) -> DataFrame:
    """Read a catalog table, registering it from ``path`` if needed (e.g. when there is no metastore)."""
    if path is not None:
        if not HadoopFileSystem(spark).is_finished(path):
            raise IncompleteInputError(
                f"{table_name} is missing or was not written to its end"
            )
        if not spark.catalog.tableExists(table_name):
            spark.catalog.createTable(table_name, path, "parquet")
    return spark.table(table_name)


def overwrite_table(df: DataFrame, table_name: str, path: str) -> DataFrame:
    """Overwrite a catalog table's data and schema with ``df`` at ``path`` and return the saved table."""
    create_parquet_writer(df).mode("overwrite").option("path", path).saveAsTable(
        table_name
    )
    return table_scan(df.sparkSession, table_name)


def load_table(
    spark: SparkSession, source_path: str, table_name: str, path: str
) -> DataFrame:
    """Overwrite a catalog table with an exact copy of the fully written Parquet folder at ``source_path``."""
    return overwrite_table(read_parquet(spark, source_path), table_name, path)


class Warehouse:
    """Bronze folders and the ``silver`` and ``gold`` namespaces, all stored under ``root``.

    ``suffix`` is appended to both namespaces so that several warehouses can share one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ""):
        fs = HadoopFileSystem(spark)
        self.spark = configure(spark)
        # The catalog would resolve a relative path against its own warehouse directory.
        self.root = fs.absolute(root)
        self.suffix = suffix
        for layer in (SILVER, GOLD):
            namespace = quoted(layer + suffix)
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION :path",
                {"path": self.path(layer)},
            )
            location = unquote(spark.catalog.getDatabase(namespace).locationUri)
            if fs.absolute(location) != self.path(layer):
                raise NamespaceConflictError(
                    f"{namespace} belongs to {location}; give {root} a suffix of its own"
                )

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Return the warehouse at ``root``, or a temporary one with isolated namespaces if ``root`` is omitted."""
        if root is not None:
            return cls(spark, root)
        root = create_scratch_folder(spark, "warehouse")
        return cls(spark, root, suffix=f"_{root[-12:]}")

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def table_name(self, layer: str, name: str) -> str:
        return f"{layer}{self.suffix}.{name}"

    def read(self, layer: str, name: str) -> DataFrame:
        return table_scan(
            self.spark, self.table_name(layer, name), self.path(layer, name)
        )

    def replace(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        return overwrite_table(df, self.table_name(layer, name), self.path(layer, name))

    def promote(self, name: str) -> DataFrame:
        """Overwrite a Silver table with the contents of its Bronze folder."""
        return load_table(
            self.spark,
            self.path(BRONZE, name),
            self.table_name(SILVER, name),
            self.path(SILVER, name),
        )
