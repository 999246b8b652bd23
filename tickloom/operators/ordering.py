"""Exact prefix sums, ranks and medians for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, spark_partition_id

from tickloom.operators.rows import broadcast_if_small
from tickloom.sources.scratch import Materializer, materialize

# Medians are first located in a log-scale histogram with this many bins per power of two.
# Doubles span about 2,100 powers of two, which bounds the histogram size regardless of row count.
_BINS_PER_DOUBLING = 64
_MIN_EXPONENT = -1075


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    weight_col: str,
    output_col: str,
    materializer: Materializer | None = None,
) -> DataFrame:
    """Add the sum of ``weight_col`` over all preceding rows in the group as ``output_col``.

    A single window would send a whole group to one task. Instead, rows are range-partitioned and
    each partition's running total is offset by the totals of earlier partitions. The partitions are
    materialized because their boundaries are sampled and could change if recomputed.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "slice", spark_partition_id()
    )
    materialized = (
        materializer(partitioned)
        if materializer
        else materialize(partitioned, "slices")
    )

    def sum_preceding(
        partition_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        return F.sum(weight_col).over(running_window) - col(weight_col)

    partition_key = [*group_cols, "slice"]
    totals = materialized.groupBy(*partition_key).agg(
        F.sum(weight_col).alias(weight_col)
    )
    offsets = totals.select(
        *partition_key, sum_preceding(group_cols, ["slice"]).alias("offset")
    )
    return (
        materialized.withColumn(output_col, sum_preceding(partition_key, order_cols))
        .join(offsets, partition_key)
        .withColumn(output_col, col(output_col) + col("offset"))
        .drop("slice", "offset")
    )


def rank_descending(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the descending rank of each distinct value per group, with gaps after ties."""
    value_counts = df.groupBy(*group_cols, value_col).agg(expr("count(*) AS ties"))
    ranked = with_exclusive_prefix_sum(
        value_counts, group_cols, [desc(value_col)], "ties", "greater"
    )
    return ranked.selectExpr(*group_cols, value_col, f"greater + 1 AS {output_col}")


def compute_exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of a non-null column per group.

    For an even row count, the two middle values are averaged.

    Spark's ``median`` collects a group's values in one task. This scans ``df`` twice instead: a
    histogram locates the bins containing the median, and only the values in those bins are sorted.
    """
    magnitude_expr = (
        f"ceil((log2(abs({value_col})) - {_MIN_EXPONENT}) * {_BINS_PER_DOUBLING})"
    )
    binned = df.withColumn(
        "bin",
        expr(f"IF({value_col} = 0, 0, int(sign({value_col})) * {magnitude_expr})"),
    )
    group_window = Window.partitionBy(*group_cols)
    median_bins = (
        binned.groupBy(*group_cols, "bin")
        .agg(expr("count(*) AS weight"))
        .withColumn("total", F.sum("weight").over(group_window))
        .withColumn(
            "below", F.sum("weight").over(group_window.orderBy("bin")) - col("weight")
        )
        .filter(_contains_median_expr("below"))
        .select(
            *group_cols,
            "bin",
            "total",
            F.min("below").over(group_window).alias("skipped"),
        )
    )
    candidates = (
        binned.join(broadcast_if_small(median_bins), [*group_cols, "bin"])
        .groupBy(*group_cols, "total", "skipped", value_col)
        .agg(expr("count(*) AS weight"))
    )
    return (
        with_exclusive_prefix_sum(
            candidates, group_cols, [value_col], "weight", "below"
        )
        .filter(_contains_median_expr("skipped + below"))
        .groupBy(*group_cols)
        .agg(avg(value_col).alias(output_col))
    )


def _contains_median_expr(start: str) -> str:
    """Build a SQL predicate for whether ``[start, start + weight)`` contains a median position."""
    return f"{start} <= total DIV 2 AND {start} + weight > (total - 1) DIV 2"
