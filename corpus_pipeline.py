"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages except the last preserve the input schema, including extra columns.
Rows are not dropped for having a null ID or null or empty text, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from buyerlens.llm.decontamination import drop_contaminated
from buyerlens.llm.near_duplicates import drop_near_duplicates
from buyerlens.llm.packing import pack_documents, write_buckets
from buyerlens.llm.queries import read_table, tokenizer_file, toxicity_model
from buyerlens.llm.secret_scan import redact_secrets
from buyerlens.llm.storage import materialize
from buyerlens.llm.toxicity import drop_toxic
from buyerlens.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by the clause grammar model fitted on the ``labels`` table."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage, either verbatim or with numbers and names substituted."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` if present. No documents are dropped."""
    masked_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split the token IDs into sequences with power-of-two lengths, up to 1,024."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage for the next."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output",
        help="new folder for the sequences, which gets one subfolder per length",
    )
    args = parser.parse_args()
    write_buckets(run(build_session(), args.tables), args.output)


if __name__ == "__main__":
    main()
