"""Deduplicate incoming rows and merge them into stored tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, to_date, when

from tickloom.functions.epoch import utc_date, utc_literal
from tickloom.functions.measures import candle_range
from tickloom.operators.bars import hourly_bars
from tickloom.operators.indicators import recompute_affected_rows
from tickloom.operators.rows import (
    get_max_row_per_key,
    row_changed_expr,
    join_old_and_new,
    union_all,
)
from tickloom.schemas import (
    CANDLE_MEASURES,
    DAY_KEY,
    HOUR_KEY,
    MARKET_MEASURES,
    SAMPLE_KEY,
)

_ARRIVAL_ORDER = ("fetched_at", "fetch_id")


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate samples, keeping the row from the latest API call for each key."""
    return get_max_row_per_key(samples, SAMPLE_KEY, [*_ARRIVAL_ORDER, *MARKET_MEASURES])


def select_most_complete_bars(ticks: DataFrame) -> DataFrame:
    """Select one call's bar per coin and hour, preferring the latest tick, then the most ticks."""
    bars = hourly_bars(ticks, per=["coin_id", *_ARRIVAL_ORDER])
    order_cols = ["timestamp", "tick_count", *_ARRIVAL_ORDER, *MARKET_MEASURES, "date"]
    return get_max_row_per_key(bars, HOUR_KEY, order_cols)


def merge_samples(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert samples and add an ``outcome`` column. Incoming values replace stored ones."""
    merged = _merge(
        stored, incoming, SAMPLE_KEY, MARKET_MEASURES, row_changed_expr(MARKET_MEASURES)
    )
    return merged.withColumn("date", utc_date("timestamp"))


def merge_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert bars and add an ``outcome`` column. Updates require a more recent last tick."""
    value_cols = ["timestamp", *MARKET_MEASURES]
    merged = _merge(
        stored, incoming, HOUR_KEY, value_cols, "new.timestamp > old.timestamp"
    )
    return merged.withColumn("date", to_date("hour_ts"))


def _merge(
    stored: DataFrame,
    incoming: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    update_condition: str,
) -> DataFrame:
    outcome_expr = f"""
        CASE WHEN old IS NULL THEN 'inserted'
             WHEN new IS NOT NULL AND {update_condition} THEN 'updated'
             ELSE 'kept'
        END
    """
    return (
        join_old_and_new(
            stored.select(*key_cols, *value_cols),
            incoming.select(*key_cols, *value_cols),
            key_cols,
        )
        .withColumn("outcome", expr(outcome_expr))
        .withColumn("chosen", expr("IF(outcome = 'kept', old, new)"))
        .select(*key_cols, "chosen.*", "outcome")
    )


def compute_input_checksums(*tables: DataFrame) -> DataFrame:
    """Sum row hashes into two order-independent checksums per coin for change detection."""
    # xxhash64 skips nulls, so hash a null flag alongside each value.
    hash_args_per_table = [
        [f"{name}, isnull({name})" for name in df.columns] for df in tables
    ]
    hashed_tables = [
        df.selectExpr("coin_id", f"xxhash64({', '.join(hash_args)}) AS digest")
        for df, hash_args in zip(tables, hash_args_per_table)
    ]
    low_expr = "sum(shiftright(shiftleft(digest, 32), 32))"
    high_expr = "sum(shiftright(digest, 32))"
    checksums = expr(f"{low_expr} AS low_bits"), expr(f"{high_expr} AS high_bits")
    return union_all(hashed_tables).groupBy("coin_id").agg(*checksums)


def find_changed_coins(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the coins whose checksums differ between the two tables or are missing from one."""
    combined = current.unionByName(previous, allowMissingColumns=True)
    return (
        combined.groupBy(*current.columns)
        .count()
        .filter("count = 1")
        .select("coin_id")
        .distinct()
    )


def compute_fact_changes(
    stored: DataFrame, inputs: DataFrame, run_ts: datetime
) -> DataFrame:
    """Compute the upserts and deletes that sync a stored fact table with the current daily inputs.

    ``inputs_changed_ts`` is set to ``run_ts`` only for days whose own inputs changed.
    """
    value_cols = [*MARKET_MEASURES, *CANDLE_MEASURES]
    changed_ts = when(col("changed"), utc_literal(run_ts)).otherwise(
        col("old.inputs_changed_ts")
    )
    series = (
        join_old_and_new(
            stored.select(*DAY_KEY, *value_cols, "inputs_changed_ts"), inputs, DAY_KEY
        )
        .selectExpr(
            "*", f"{row_changed_expr(value_cols)} AS changed", "new IS NULL AS removed"
        )
        .select(
            *DAY_KEY,
            "new.*",
            "changed",
            "removed",
            changed_ts.alias("inputs_changed_ts"),
        )
    )
    return recompute_affected_rows(series, "date").withColumn(
        "intraday_range_pct", candle_range()
    )


def compute_series_upserts(
    stored: DataFrame,
    incoming: DataFrame,
    time_col: str,
    precedence_cols: Sequence[str],
) -> DataFrame:
    """Compute the upserts to a stored indicator series for new or late-arriving rows.

    Both sides have one row per coin and ``time_col``. An incoming row is applied if its key is new
    or it compares greater than the stored row on ``precedence_cols``, which must include the price.
    """
    key_cols = ["coin_id", time_col]
    series = (
        join_old_and_new(
            stored.select(*key_cols, *precedence_cols),
            incoming.select(*key_cols, *precedence_cols),
            key_cols,
        )
        .withColumn("changed", expr("coalesce(new > old, old IS NULL)"))
        .withColumn("chosen", expr("IF(changed, new, old)"))
        .selectExpr(*key_cols, "chosen.*", "changed", "false AS removed")
    )
    return recompute_affected_rows(series, time_col)
