"""SCD Type 2 history of the raw tables and revision tracking across successive loads."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tickloom.functions.coins import business_key
from tickloom.functions.epoch import utc_literal
from tickloom.operators.bars import get_daily_prices, drop_null_dates
from tickloom.operators.rows import (
    get_max_row_per_key,
    row_changed_expr,
    join_old_and_new,
)
from tickloom.operators.runs import (
    max_value_subquery,
    compute_state_transitions,
    with_effective_run,
)
from tickloom.schemas import ALERT_KEY, DAY_KEY, MARKET_MEASURES, SAMPLE_KEY


def merge_scd2_versions(
    open_versions: DataFrame,
    source: DataFrame,
    measures: Sequence[str],
    run_ts: datetime,
) -> DataFrame:
    """Return the SCD2 versions that are open after a run, plus those the run closes.

    ``source`` is a full snapshot of the raw table at that run. A new key opens a version, a missing
    key closes one, and a changed measure does both. Duplicate source keys resolve to the maximum
    row, ordered by ``measures`` and then date.
    """
    value_cols = [*measures, "date"]
    joined = join_old_and_new(
        open_versions.select(*SAMPLE_KEY, *value_cols, "valid_from"),
        get_max_row_per_key(source, SAMPLE_KEY, value_cols).withColumn(
            "valid_from", utc_literal(run_ts)
        ),
        SAMPLE_KEY,
    ).withColumns(
        {"changed": expr(row_changed_expr(measures)), "now": utc_literal(run_ts)}
    )
    stack_versions_expr = """
        stack(2, old, IF(changed, now, NULL), IF(changed, new, NULL), NULL) AS (version, valid_to)
    """
    return (
        joined.selectExpr(*SAMPLE_KEY, stack_versions_expr)
        .filter("version IS NOT NULL")
        .select(
            *SAMPLE_KEY, "version.*", "valid_to", business_key().alias("business_key")
        )
        .selectExpr(
            "*",
            "valid_from AS updated_at",
            "md5(concat(business_key, '|', string(valid_from))) AS scd_id",
        )
    )


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions valid at ``as_of``. Each retains the ``date`` it was opened with."""
    as_of_ts = utc_literal(as_of)
    not_expired = col("valid_to").isNull() | (col("valid_to") > as_of_ts)
    return history.filter((col("valid_from") <= as_of_ts) & not_expired)


def diff_loads(
    loads: DataFrame, measures: Sequence[str] = MARKET_MEASURES
) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive loads."""
    changes = compute_state_transitions(loads, "run_ts", SAMPLE_KEY, measures).filter(
        row_changed_expr(measures)
    )
    return changes.withColumn("business_key", business_key()).selectExpr(
        "run_ts",
        "business_key",
        """
        CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END
        AS change_type
        """,
        *(
            f"{side}.{name} AS {side}_{name}"
            for side in ("old", "new")
            for name in measures
        ),
    )


def price_revisions(loads: DataFrame) -> DataFrame:
    """Summarize the count and size of sample revisions between consecutive loads, per coin."""
    revised_expr = (
        f"old IS NOT NULL AND new IS NOT NULL AND {row_changed_expr(MARKET_MEASURES)}"
    )
    change_expr = (
        "IF(revised AND old.price > 0, abs(new.price - old.price) / old.price, NULL)"
    )
    return (
        compute_state_transitions(loads, "run_ts", SAMPLE_KEY, MARKET_MEASURES)
        .withColumn("revised", expr(revised_expr))
        .groupBy(*SAMPLE_KEY)
        .agg(
            expr("count_if(revised) AS revisions"),
            expr(f"max({change_expr}) AS change"),
        )
        .groupBy("coin_id")
        .agg(
            expr("count(*) AS sample_count"),
            expr("count_if(revisions > 0) AS revised_samples"),
            expr("sum(revisions) AS revision_count"),
            expr("max(change) AS max_price_change"),
        )
    )


def get_alert_prices_as_of(alert_log: DataFrame, loads: DataFrame) -> DataFrame:
    """Return each logged alert with its daily price as of the alert run and the latest load."""
    alerts = alert_log.select(*ALERT_KEY, "alert_run_ts")
    alerts_with_run = with_effective_run(
        alerts, "alert_run_ts", loads, "known_run_ts"
    ).distinct()
    prices_by_run = get_max_row_per_key(
        drop_null_dates(loads), [*DAY_KEY, "run_ts"], ["timestamp", "price"]
    ).selectExpr(
        "coin_id", "date AS alert_date", "run_ts AS known_run_ts", "price AS price_then"
    )
    current_prices = get_daily_prices(
        loads.filter(col("run_ts") == max_value_subquery(loads, "run_ts"))
    ).selectExpr("coin_id", "date AS alert_date", "price AS price_now")
    return (
        alerts_with_run.join(
            prices_by_run, ["coin_id", "alert_date", "known_run_ts"], "left"
        )
        .join(current_prices, ["coin_id", "alert_date"], "left")
        .selectExpr(
            *alerts.columns,
            "known_run_ts",
            "price_then",
            "price_now",
            "NOT price_then <=> price_now AS restated",
        )
    )
