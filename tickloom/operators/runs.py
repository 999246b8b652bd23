"""Helpers for querying and diffing tables that store a full snapshot per scheduled run.

The list of runs grows with the schedule, not with data volume: one entry per day or hour.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, sort_array

from tickloom.functions.epoch import utc_literal
from tickloom.functions.measures import nan_to_null
from tickloom.operators.rows import broadcast_if_small, prevent_inlining, union_all


def get_run_timestamps(*dfs: DataFrame) -> list[datetime]:
    """Return the sorted, distinct ``run_ts`` values across the given DataFrames."""
    runs_df = union_all([df.select("run_ts") for df in dfs]).distinct()
    return sorted(row.run_ts for row in runs_df.collect())


def filter_by_run(snapshots_df: DataFrame, run_ts: datetime) -> DataFrame:
    """Return the snapshot for one run, without the ``run_ts`` column."""
    return snapshots_df.filter(col("run_ts") == utc_literal(run_ts)).drop("run_ts")


def max_value_subquery(df: DataFrame, column: str) -> Column:
    """Return the maximum value of a column as a scalar subquery."""
    return df.select(F.max(column)).scalar()


def _collect_sorted_runs(snapshots_df: DataFrame, run_col: str) -> DataFrame:
    return (
        snapshots_df.select(run_col)
        .distinct()
        .select(sort_array(collect_list(run_col)).alias("runs"))
    )


def with_next_run(snapshots_df: DataFrame, run_col: str) -> DataFrame:
    """Add a ``next_run`` column with the following run, or null for the last run."""
    next_runs_df = (
        _collect_sorted_runs(snapshots_df, run_col)
        .selectExpr("runs", f"posexplode(runs) AS (position, {run_col})")
        .selectExpr(run_col, "get(runs, position + 1) AS next_run")
    )
    return snapshots_df.join(broadcast_if_small(next_runs_df), run_col)


def with_effective_run(
    df: DataFrame, time_col: str, snapshots_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the latest snapshot ``run_ts`` at or before each row's ``time_col``, or null if none."""
    effective_runs_df = (
        df.select(time_col)
        .distinct()
        .withColumn("runs", _collect_sorted_runs(snapshots_df, "run_ts").scalar())
        .selectExpr(time_col, prevent_inlining("runs", "runs"))
        .selectExpr(
            time_col,
            f"array_max(filter(runs, run -> run <= {time_col})) AS {output_col}",
        )
    )
    return df.join(broadcast_if_small(effective_runs_df), time_col)


def compute_state_transitions(
    snapshots_df: DataFrame,
    run_col: str,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the previous (``old``) and current (``new``) ``value_cols`` for each run and key.

    A struct is null if the key is absent from that run. Duplicate keys within a run resolve to the
    maximum row. Each row is emitted for both its own run and the next, so a single aggregation
    deduplicates the rows and compares all consecutive runs.
    """
    stack_expr = f"stack(2, {run_col}, true, next_run, false) AS ({run_col}, is_new)"
    return (
        with_next_run(nan_to_null(snapshots_df), run_col)
        .selectExpr(*key_cols, f"struct({', '.join(value_cols)}) AS state", stack_expr)
        .filter(f"{run_col} IS NOT NULL")
        .groupBy(*key_cols, run_col)
        .agg(
            expr("max(IF(is_new, NULL, state)) AS old"),
            expr("max(IF(is_new, state, NULL)) AS new"),
        )
    )
