"""Read and write CSV files with headers. Quoted fields may contain commas, line breaks and doubled quotes."""

import re
from collections.abc import Sequence
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, collect_set, lit
from pyspark.sql.types import StringType, StructField, StructType

from buyerlens.errors import SourceFileError
from buyerlens.operators.joins import union_all
from buyerlens.sources.csv_text import split_files
from buyerlens.sources.files import HadoopFileSystem

DIALECT = {"header": True, "quote": '"', "escape": '"'}
_PRESERVE_TEXT_OPTIONS = {
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")

# These settings give each file its own input partition. Only files larger than 1 TB are split.
_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": 1 << 40,
    "spark.sql.files.openCostInBytes": 1 << 40,
    "spark.sql.files.minPartitionNum": 1,
}


def csv_scan(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a file, folder or glob as string columns, resolving each file's columns by its own header.

    Spark would apply one file's header to all of them and silently swap reordered columns, so the first
    line of every file is read beforehand. Multiline files are not splittable and are read by one task each;
    deliver large exports as many files, or disable ``multi_line`` if no field spans lines.
    """
    check_source_files(spark, [path])
    file_headers = _headers(spark, path)
    distinct_headers = sorted(file_headers.agg(collect_set("header")).first()[0])
    if not distinct_headers:
        raise SourceFileError(f"no header in {path}")

    def get_paths_for_header(header: list[str]) -> str | list[str]:
        if len(distinct_headers) == 1:
            return path
        matching_files = file_headers.filter(col("header") == lit(header)).select(
            "file_path"
        )
        return [
            _GLOB_CHARACTER.sub(r"\\\g<0>", unquote(file))
            for (file,) in matching_files.toLocalIterator()
        ]

    return union_all(
        spark.read.csv(
            get_paths_for_header(header),
            _text_schema(header, path),
            multiLine=multi_line,
            **DIALECT,
        )
        for header in distinct_headers
    )


def _headers(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_path`` and ``header`` of every file with at least one non-blank line."""
    session = spark.newSession()
    for key, value in _ONE_TASK_PER_FILE.items():
        session.conf.set(key, value)
    lines = session.read.text(path).filter(btrim("value", lit(" \ufeff")) != "")
    lines = lines.filter("_metadata.file_block_start = 0").selectExpr(
        "value AS csv_text", "_metadata.file_path"
    )
    # Use the RDD API because no DataFrame operator lets a task stop reading after its first row.
    return split_files(
        session.createDataFrame(
            lines.rdd.mapPartitions(lambda rows: islice(rows, 1)), lines.schema
        )
    )


def _text_schema(header: Sequence[str], path: str) -> StructType:
    names = [name or f"_c{position}" for position, name in enumerate(header)]
    if len({name.lower() for name in names}) < len(names):
        raise SourceFileError(f"a header in {path} repeats a name: {header}")
    return StructType([StructField(name, StringType()) for name in names])


def csv_sink(df: DataFrame, path: str, compressed: bool = False) -> DataFrame:
    """Overwrite a folder with CSV files, including headers and preserving all characters, and read it back.

    CSV does not distinguish empty strings from nulls; both are read back as null.
    """
    writer = df.write.options(**_GZIP_OPTIONS) if compressed else df.write
    writer.csv(
        path,
        mode="overwrite",
        **DIALECT,
        **_PRESERVE_TEXT_OPTIONS,
        **_TIMESTAMP_OPTIONS,
    )
    return df.sparkSession.read.csv(
        path, df.schema, multiLine=True, **DIALECT, **_TIMESTAMP_OPTIONS
    )


def check_source_files(spark: SparkSession, paths: list[str]) -> None:
    """Raise ``SourceFileError`` if any path has no data files or has a zero-byte file, listing every failure."""
    fs, errors = HadoopFileSystem(spark), []
    for path in paths:
        is_missing = True
        for file, size in fs.data_files(path):
            is_missing = False
            if not size:
                errors.append(f"{file} has zero bytes")
        if is_missing:
            errors.append(f"{path} is missing")
    if errors:
        raise SourceFileError("; ".join(errors))
