"""Readers and helpers for the tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/documents.parquet").select(
        *DOCUMENT_COLUMNS
    )


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read human ``quality`` and ``toxic`` labels (0, 1 or null) for a subset of documents."""
    return spark.read.parquet(f"{corpus_dir}/labels.parquet").select(
        "doc_id", "quality", "toxic"
    )


def get_unanimous_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents whose 0/1 labels in ``column`` all agree."""
    valid_df = labels.filter(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1))
    unanimous_label = F.when(F.min(column) == F.max(column), F.min(column).cast("int"))
    return valid_df.groupBy("doc_id").agg(unanimous_label.alias("label")).dropna()


def cross_validation_fold(num_folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
