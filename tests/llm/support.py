"""Test helpers, synthetic documents and edge-case rows that every corpus operator must handle."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tickloom.sources.datasets import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key finding_key fingerprint spans origin found leader count score kept slot shard "
    "table_slot n_words words toxic features sign n_tokens part ids row"
).split()


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate ``n_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return ``(doc_id, text)`` edge cases.

    Covers null, blank, long and non-ASCII texts; null, negative and duplicate ids; and an exact
    duplicate row.
    """
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f"),
        (9004, "one"),
        (None, random_text(9005, 30)),
        (None, None),
        (9006, random_text(9006, 120)),
        (9006, random_text(9006, 120)),
        (9007, random_text(9007, 25)),
        (9007, random_text(9008, 25)),
        (-9009, "ÉTÉ İstanbul ΟΔΟΣ 東京 駅 🙂 é nul\x00byte next \x1cfield\x85"),
        (9010, random_text(9010, 60_000)),
    ]


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns that collide with internal names."""
    df = create_local_df(spark, rows, "doc_id BIGINT, text STRING").repartition(
        partitions
    )
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def with_edge_case_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names need quoting or collide case-insensitively, and an unorderable map."""
    column_names = ("meta.url", "two words", "Finding_Key_", "SPANS_", "Table_Shard")
    tags = create_map(lit("kind"), lit("extra"))
    return rows.select(
        "*", *(lit("extra").alias(name) for name in column_names), tags.alias("tags")
    )


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def row_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Return rows as a multiset, for comparisons that ignore order but count duplicates."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or rows.columns).collect()
    return Counter(map(tuple, rows))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def small_batches(spark: SparkSession, rows: int = 7):
    """Force groups to span multiple Arrow batches and tasks, as they do in a large corpus."""
    return settings(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(rows),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )


def physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()
