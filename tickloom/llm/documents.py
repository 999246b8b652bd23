"""Helpers for joining operator results back to their source documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, xxhash64

# Assumes rows with a few numeric columns, which gives a hash table of tens of megabytes.
BROADCAST_ROWS = 500_000


def document_key() -> Column:
    """Build a key of id and text hash that identifies a document despite null or duplicate ids.

    The struct itself is never null, and joins treat null ids inside it as equal.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame, weight: Column | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``BROADCAST_ROWS`` rows, to avoid a shuffle.

    For rows that contain arrays, pass ``weight`` to count each as that many rows.
    """
    row_count = df.agg(F.sum(lit(1) if weight is None else weight)).first()[0] or 0
    return broadcast(df) if row_count <= BROADCAST_ROWS else df


def join_on_document_key(docs: DataFrame, results_df: DataFrame, how: str) -> DataFrame:
    """Join documents to results whose ``key`` column contains a ``document_key``."""
    join_key = unique_column_name(docs, "finding_key")
    renamed_df = results_df.withColumnRenamed("key", join_key)
    return docs.join(renamed_df, document_key() == col(join_key), how).drop(join_key)
