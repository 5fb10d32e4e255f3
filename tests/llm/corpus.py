"""Small synthetic corpora for tests."""

import random
import re
import string
import zlib
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_data_folder, table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row_key rank score kept node block shard host words spans ids start matches verdict key toxic".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def in_fold(doc_id: int, num_folds: int, fold: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha ke li mo nü".split()
    return " ".join(
        "".join(syllables[int(d)] for d in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, duplicate rows and IDs, extreme IDs, unusual characters and long texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "one"),
        (6, generate_text(6, 80)),
        (6, generate_text(6, 80)),
        (7, generate_text(7, 60)),
        (7, generate_text(8, 60)),
        (None, generate_text(7, 60)),
        (None, generate_text(9, 70)),
        (None, None),
        (-(2**63), "É é\xa0x \U0001f600 \x00 \x1c 漢字\u2003\u0085 " * 12),
        (2**63 - 2, generate_text(6, 80).upper()),
        (8, generate_text(10, 40_000, vocabulary=60) + " " + generate_text(8, 60)),
        (9, "x" * 70_000),
    ]


def create_documents_df(
    spark: SparkSession,
    records: Iterable[tuple],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names conflict with internal ones or need quoting."""
    extra_columns = {name: lit("extra") for name in (*CONFLICTING_COLUMNS, "a.b")}
    return table(spark, schema, records).repartition(3).withColumns(extra_columns)


def sample(table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_data_folder(scale)}/{table_name}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, query: str) -> list[tuple]:
    conn = duckdb.connect()
    conn.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
    return conn.sql(query).fetchall()
