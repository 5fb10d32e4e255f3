"""Parse CSV files stored as table rows, with each file's full content in ``csv_text``.

Spark's CSV reader applies one header to all files and hides ragged records. Here each file is
parsed independently, with regular expressions that run inside the scan and never backtrack.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    length,
    lit,
    nullif,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    transform,
    when,
)

from buyerlens.functions.columns import ColumnOrName

LANDING_SCHEMA = "file_id bigint, drop_id bigint, source_table string, landed_at timestamp_ntz, csv_text string"

# Records from files above this size are repartitioned across tasks.
LARGE_FILE_BYTES = 1 << 20

# A quote opens a quoted section only at the start of a field; anywhere else it is a literal character.
# On long inputs, Java matches an atomic group more than twice as fast as the equivalent possessive quantifier.
_FIELD = r'(?:"(?>[^"]*)")*+(?>[^,\r\n]*)'
_RECORD = rf"(?:\A\ufeff)?+(?!\A\ufeff)(?=[^\r\n])({_FIELD}(?:,{_FIELD})*+)"
_TERMINATED_FIELD = rf"({_FIELD}),"


def split_records(text: Column) -> Column:
    """Split CSV text into records, header first, skipping empty lines and a leading byte-order mark."""
    return regexp_extract_all(text, lit(_RECORD), 1)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(_TERMINATED_FIELD), 1)


def unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def split_files(files: DataFrame) -> DataFrame:
    """Add each file's ``header`` (column names) and ``records`` (data records). Both are empty for an empty file."""
    lines = col("_lines")
    return (
        files.withColumn("_lines", split_records(col("csv_text")))
        .withColumns(
            {
                "header": coalesce(
                    transform(split_fields(get(lines, 0)), unquote), array()
                ),
                "records": F.slice(lines, 2, size(lines)),
            }
        )
        .drop("_lines")
    )


def explode_records(files: DataFrame, keep: Sequence[ColumnOrName]) -> DataFrame:
    """Explode each file into one row per data ``record``, or a single null ``record`` if it has none.

    ``keep`` lists the file columns, or expressions on ``header``, to include. A large file is split into
    records by a single task; the records are then repartitioned to parallelize downstream processing.
    """

    def extract_records(df: DataFrame) -> DataFrame:
        parsed_files = split_files(df).select(*keep, "records")
        return parsed_files.select(
            "*", posexplode_outer("records").alias("_place", "record")
        ).drop("records")

    is_large = octet_length("csv_text") > LARGE_FILE_BYTES
    large_file_records = extract_records(files.filter(is_large)).repartition(
        F.hash("_place", "record")
    )
    return (
        extract_records(files.filter(~is_large))
        .unionByName(large_file_records)
        .drop("_place")
    )


def read_csv_records(
    files: DataFrame, columns: Sequence[str], keep: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Return one row per data record, with the file's ``keep`` columns followed by ``columns`` as strings.

    Columns are resolved by each file's own header. Missing columns, empty fields and fields missing
    from a short record are null.
    """
    positions = array(
        *[array_position("header", name).cast("int") - 1 for name in columns]
    )
    records = (
        explode_records(files, [*keep, positions.alias("_positions")])
        .filter(isnotnull("record"))
        .withColumn("_fields", split_fields(col("record")))
    )
    values = [
        nullif(unquote(get("_fields", get("_positions", index))), lit("")).alias(name)
        for index, name in enumerate(columns)
    ]
    return records.select(*keep, *values)


def zero_byte_files(files: DataFrame) -> DataFrame:
    """Return the empty files, which a reader would silently skip."""
    return files.filter(col("csv_text") == "").drop("csv_text")
