"""Queries over the alert log, where each run writes a full snapshot of all historical alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number, unix_date

from tickloom.operators.runs import max_value_subquery, compute_state_transitions
from tickloom.schemas import ALERT_KEY


def get_latest_alerts(alert_log: DataFrame) -> DataFrame:
    """Return the distinct alerts from the latest run."""
    is_latest_run = col("alert_run_ts") == max_value_subquery(alert_log, "alert_run_ts")
    return alert_log.filter(is_latest_run).distinct()


def alert_monitor(alert_log: DataFrame) -> DataFrame:
    """Return the latest run's alert count and most recent alert per coin, type and level."""
    return summarize_alerts(get_latest_alerts(alert_log))


def summarize_alerts(alerts: DataFrame) -> DataFrame:
    """Return the count and latest alert per coin, type and level, given one run's distinct alerts."""
    return alerts.groupBy("coin_id", "alert_type", "alert_level").agg(
        expr("count(*) AS alert_count"),
        expr("max(alert_date) AS latest_alert_date"),
        expr("max_by(alert_value, alert_date) AS latest_alert_value"),
        expr("max(alert_run_ts) AS alert_run_ts"),
    )


def group_alert_episodes(alert_log: DataFrame) -> DataFrame:
    """Group the latest run's alerts into episodes of consecutive days, each with its peak value."""
    window = Window.partitionBy("coin_id", "alert_type").orderBy("alert_date")
    peak_expr = "IF(alert_type = 'RSI_OVERSOLD', min(alert_value), max(alert_value))"
    return (
        get_latest_alerts(alert_log)
        .withColumn("episode", unix_date("alert_date") - row_number().over(window))
        .groupBy("coin_id", "alert_type", "episode")
        .agg(
            expr("min(alert_date) AS start_date"),
            expr("max(alert_date) AS end_date"),
            expr("count(*) AS day_count"),
            expr(f"{peak_expr} AS peak_value"),
        )
        .drop("episode")
    )


def deduplicate_alerts(alert_log: DataFrame) -> DataFrame:
    """Return one row per alert with its latest value, run history and whether it is still current."""
    alerts = (
        alert_log.distinct()
        .groupBy(*ALERT_KEY)
        .agg(
            expr("max_by(alert_value, alert_run_ts) AS alert_value"),
            expr("max_by(alert_level, alert_run_ts) AS alert_level"),
            expr("min(alert_run_ts) AS first_run_ts"),
            expr("max(alert_run_ts) AS last_run_ts"),
            expr("count(*) AS run_count"),
        )
    )
    is_current = col("last_run_ts") == max_value_subquery(alert_log, "alert_run_ts")
    return alerts.withColumn("is_current", is_current)


def diff_alert_runs(alert_log: DataFrame) -> DataFrame:
    """Return the alerts that each run raised or withdrew relative to the previous run."""
    return (
        compute_state_transitions(
            alert_log, "alert_run_ts", ALERT_KEY, ["alert_value", "alert_level"]
        )
        .filter("old IS NULL OR new IS NULL")
        .selectExpr(
            "alert_run_ts",
            *ALERT_KEY,
            "IF(old IS NULL, 'raised', 'withdrawn') AS change_type",
            "coalesce(new, old).alert_value AS alert_value",
            "coalesce(new, old).alert_level AS alert_level",
        )
    )
