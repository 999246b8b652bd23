"""Reports on the state of the warehouse tables after each of the given runs.

Earlier table versions remain readable, so a report can be generated at any later time. All rows
of a report are computed in a single aggregation.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickloom.functions.epoch import as_utc
from tickloom.jobs.transform import FactCheckResult
from tickloom.operators.rows import union_all
from tickloom.sources.datasets import create_local_df, no_rows
from tickloom.sources.warehouse import Warehouse

RAW_TABLES = ("market_daily", "ohlc")
DAILY_TABLES = (
    *RAW_TABLES,
    "indicators",
    "market_history",
    "ohlc_history",
    "forecasts",
    "alerts",
)

# Maps each derived table to the SQL expression for the run timestamp of its rows.
_TIMESTAMP_COLUMNS = {
    "indicators": "NULL",
    "market_history": "valid_from",
    "ohlc_history": "valid_from",
    "forecasts": "forecast_run_ts",
    "alerts": "alert_run_ts",
}

_STEP_TABLE_SCHEMA = "step INT, stage STRING, succeeded BOOLEAN, table_name STRING"
_RUN_TABLE_SCHEMA = "run_ts TIMESTAMP_NTZ, table_name STRING"
_RUN_CHECK_SCHEMA = (
    "run_ts TIMESTAMP_NTZ, built_rows BIGINT, null_dates BIGINT, repeated_keys BIGINT, "
    "passed BOOLEAN"
)


def table_sizes(warehouse: Warehouse, runs: Sequence[datetime]) -> DataFrame:
    """Return the row count and distinct coin count of every daily table after each run."""
    report_rows = [(as_utc(run_ts), name) for run_ts in runs for name in DAILY_TABLES]
    snapshots = [
        warehouse.table(name).read(run_ts).select("coin_id")
        for run_ts, name in report_rows
    ]
    metrics_df = (
        _union_by_report_line(warehouse.spark, snapshots, "coin_id STRING")
        .groupBy("line")
        .agg(
            expr("count(*) AS row_count"), expr("count(DISTINCT coin_id) AS coin_count")
        )
    )
    return _join_report_metrics(report_rows, _RUN_TABLE_SCHEMA, metrics_df).fillna(0)


def ingest_outcomes(warehouse: Warehouse, runs: Sequence[datetime]) -> DataFrame:
    """Report whether each run replaced each raw table, its resulting size and the coins lost."""

    def read_before_and_after(run_ts: datetime, name: str) -> DataFrame:
        before_df = (
            warehouse.table(name)
            .read(run_ts - timedelta(microseconds=1))
            .select("coin_id")
        )
        after_df = warehouse.table(name).read(run_ts).select("coin_id", "timestamp")
        return after_df.unionByName(before_df, allowMissingColumns=True)

    report_rows = [
        (as_utc(run_ts), name, warehouse.table(name).holds(run_ts))
        for run_ts in runs
        for name in RAW_TABLES
    ]
    snapshots = [read_before_and_after(run_ts, name) for run_ts, name, _ in report_rows]
    metrics_df = (
        _union_by_report_line(
            warehouse.spark, snapshots, "coin_id STRING, timestamp BIGINT"
        )
        .groupBy("line", "coin_id")
        .agg(expr("count(timestamp) AS rows_after"), expr("max(timestamp) AS newest"))
        .groupBy("line")
        .agg(
            expr("sum(rows_after) AS row_count"),
            expr("count_if(rows_after > 0) AS coin_count"),
            expr("max(newest) AS newest_timestamp"),
            expr("count_if(rows_after = 0) AS coins_lost"),
        )
    )
    report_df = _join_report_metrics(
        report_rows, f"{_RUN_TABLE_SCHEMA}, replaced BOOLEAN", metrics_df
    )
    return report_df.fillna(0, ["row_count", "coin_count", "coins_lost"])


def transform_outcomes(
    warehouse: Warehouse, checks: Mapping[datetime, FactCheckResult]
) -> DataFrame:
    """Report each run's check result and the row counts of the fact and history tables after it."""

    def read_tables_as_of(run_ts: datetime) -> DataFrame:
        tables = [
            warehouse.indicators.read(run_ts).selectExpr(
                "'fact' AS kind", "NULL AS valid_to"
            ),
            warehouse.market_history.read(run_ts).selectExpr(
                "'market' AS kind", "valid_to"
            ),
            warehouse.ohlc_history.read(run_ts).selectExpr(
                "'ohlc' AS kind", "valid_to"
            ),
        ]
        return union_all(tables)

    report_rows = [
        (
            as_utc(run_ts),
            check.built_rows,
            check.null_dates,
            check.repeated_keys,
            check.passed,
        )
        for run_ts, check in checks.items()
    ]
    snapshots = [read_tables_as_of(run_ts) for run_ts in checks]
    metrics_df = (
        _union_by_report_line(
            warehouse.spark, snapshots, "kind STRING, valid_to TIMESTAMP_NTZ"
        )
        .groupBy("line")
        .agg(
            expr("count_if(kind = 'fact') AS published_rows"),
            expr("count_if(kind = 'market') AS market_versions"),
            expr("count_if(kind = 'market' AND valid_to IS NULL) AS market_open"),
            expr("count_if(kind = 'ohlc') AS ohlc_versions"),
            expr("count_if(kind = 'ohlc' AND valid_to IS NULL) AS ohlc_open"),
        )
    )
    return _join_report_metrics(report_rows, _RUN_CHECK_SCHEMA, metrics_df).fillna(0)


def stage_outcomes(
    warehouse: Warehouse, steps: Mapping[datetime, tuple[int, str, bool]]
) -> DataFrame:
    """Report each run's step, stage and status, with each derived table's size and latest run."""
    report_rows = [
        (*step, name) for step in steps.values() for name in _TIMESTAMP_COLUMNS
    ]
    snapshots = [
        warehouse.table(name)
        .read(run_ts)
        .selectExpr("coin_id", f"{timestamp_expr} AS stamp")
        for run_ts in steps
        for name, timestamp_expr in _TIMESTAMP_COLUMNS.items()
    ]
    metrics_df = (
        _union_by_report_line(
            warehouse.spark, snapshots, "coin_id STRING, stamp TIMESTAMP_NTZ"
        )
        .groupBy("line")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT coin_id) AS coin_count"),
            expr("max(stamp) AS latest_run_ts"),
        )
    )
    return _join_report_metrics(report_rows, _STEP_TABLE_SCHEMA, metrics_df).fillna(0)


def _union_by_report_line(
    spark: SparkSession, snapshots: Sequence[DataFrame], schema: str
) -> DataFrame:
    """Union the snapshots, tagging each with its report row index in the ``line`` column."""
    tagged_dfs = [
        df.selectExpr("*", f"{index} AS line") for index, df in enumerate(snapshots)
    ]
    return (
        union_all(tagged_dfs) if tagged_dfs else no_rows(spark, f"{schema}, line INT")
    )


def _join_report_metrics(
    report_rows: Sequence[tuple], schema: str, metrics_df: DataFrame
) -> DataFrame:
    """Left join the report rows to their metrics, which are null for an empty snapshot."""
    indexed_rows = [(index, *values) for index, values in enumerate(report_rows)]
    report_df = create_local_df(
        metrics_df.sparkSession, indexed_rows, f"line INT, {schema}"
    )
    return report_df.join(metrics_df, "line", "left").drop("line")
