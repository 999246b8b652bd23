"""General-purpose DataFrame helpers that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from tickloom.functions.measures import nan_to_null

BROADCAST_ROW_LIMIT = 100_000
NUM_SALT_BUCKETS = 16


def get_max_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the key and ``order_cols`` of the maximum row per key, compared lexicographically.

    NaN is converted to null, and nulls sort lowest. Partial aggregation reduces a hot key to one
    row per task before the shuffle.
    """
    max_row = expr(f"max(struct({', '.join(order_cols)})) AS chosen")
    return (
        nan_to_null(df)
        .groupBy(*key_cols)
        .agg(max_row)
        .selectExpr(*key_cols, "chosen.*")
    )


def join_old_and_new(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Full outer join two uniquely keyed DataFrames into the key plus ``old`` and ``new`` structs.

    Each struct holds the non-key columns of its side, and is null if that side lacks the key.
    """

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        value_cols = ", ".join(
            column for column in df.columns if column not in key_cols
        )
        return df.selectExpr(*key_cols, f"struct({value_cols}) AS {alias}")

    return pack_values(old_df, "old").join(
        pack_values(new_df, "new"), list(key_cols), "full"
    )


def row_changed_expr(columns: Sequence[str]) -> str:
    """Build a SQL predicate matching inserted, deleted or updated rows, using null-safe equality."""
    all_equal = " AND ".join(f"old.{column} <=> new.{column}" for column in columns)
    return f"(old IS NULL OR new IS NULL OR NOT ({all_equal}))"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Materialize and broadcast a narrow DataFrame if it has at most ``max_rows`` rows.

    A larger DataFrame is returned unchanged and falls back to a shuffle join.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return df
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a skewed DataFrame to one with few rows per key by salting the join key.

    ``skewed_df`` is salted by hashing ``spread_by``, and ``lookup_df`` is replicated per salt.
    """
    salted_df = skewed_df.withColumn(
        "salt", expr(f"pmod(hash({spread_by}), {NUM_SALT_BUCKETS})")
    )
    replicated_df = lookup_df.withColumn(
        "salt", expr(f"explode(sequence(0, {NUM_SALT_BUCKETS - 1}))")
    )
    return salted_df.join(replicated_df, [join_key, "salt"], how).drop("salt")


def repartition_if_underparallelized(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input would use fewer than half the cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 0 < df.rdd.getNumPartitions() < parallelism / 2
        else df
    )


def prevent_inlining(expression: str, alias: str) -> str:
    """Wrap an expensive ``selectExpr`` expression so Spark cannot inline it into later filters."""
    return f"explode(array({expression})) AS {alias}"


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, as a balanced tree."""
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:]))


def union_labelled(label_col: str, **dfs: DataFrame) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        [df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()]
    )
