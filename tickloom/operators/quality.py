"""Data quality checks. Each check returns its violations, so an empty result means it passed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickloom.functions.measures import nan_to_null
from tickloom.operators.rows import union_labelled
from tickloom.schemas import DAY_KEY, SAMPLE_KEY

FACT_CHECKS = ("not_null_date", "not_null_price", "unique_coin_date", "unique_date")

CANDLE_FAULTS = {
    "missing_value": "open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL",
    "not_positive": "least(open, high, low, close) <= 0",
    "high_below_low": "high < low",
    "outside_range": "greatest(open, close) > high OR least(open, close) < low",
}


def find_violations(
    df: DataFrame, conditions: Mapping[str, str], label_col: str
) -> DataFrame:
    """Return each row once per matching condition, with its name prepended as ``label_col``."""
    labels_expr = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return (
        nan_to_null(df)
        .filter(" OR ".join(f"({condition})" for condition in conditions.values()))
        .selectExpr(f"explode(array({labels_expr})) AS {label_col}", "*")
        .filter(f"{label_col} IS NOT NULL")
    )


def find_null_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null or NaN in ``columns``, labelled with ``column_name``."""
    return find_violations(
        df, {name: f"{name} IS NULL" for name in columns}, "column_name"
    )


def repeated_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count in ``cnt``. Nulls are treated as equal."""
    return df.groupBy(*key_cols).agg(expr("count(*) AS cnt")).filter("cnt > 1")


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that appear more than once in a column."""
    duplicates = repeated_keys(df.filter(f"{column} IS NOT NULL"), [column])
    return duplicates.selectExpr(f"{column} AS unique_field", "cnt AS n_records")


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return duplicate keys with a count of distinct ``variants``; 1 means the measures match."""
    return (
        nan_to_null(df)
        .groupBy(*key_cols, *measures)
        .count()
        .groupBy(*key_cols)
        .agg(expr("sum(count) AS cnt"), expr("count(*) AS variants"))
        .filter("cnt > 1")
    )


def count_candle_faults(ohlc: DataFrame) -> DataFrame:
    """Count the failing rows per candle and fault type."""
    violations = find_violations(ohlc, CANDLE_FAULTS, "fault")
    return violations.groupBy(*SAMPLE_KEY, "fault").agg(expr("count(*) AS row_count"))


def count_fact_failures(fact: DataFrame) -> DataFrame:
    """Return one row with the failure count for each of ``FACT_CHECKS``, using a single pass."""
    return (
        fact.groupBy(*DAY_KEY)
        .agg(expr("count(*) AS copies"), expr("count_if(price IS NULL) AS unpriced"))
        .groupBy("date")
        .agg(
            expr("sum(copies) AS day_rows"),
            expr("sum(unpriced) AS unpriced"),
            expr("count_if(copies > 1) AS repeated"),
        )
        .selectExpr(
            "coalesce(sum(IF(date IS NULL, day_rows, 0)), 0) AS not_null_date",
            "coalesce(sum(unpriced), 0) AS not_null_price",
            "coalesce(sum(repeated), 0) AS unique_coin_date",
            "count_if(date IS NOT NULL AND day_rows > 1) AS unique_date",
        )
    )


def check_summary(fact: DataFrame, **violations: DataFrame) -> DataFrame:
    """Summarize the fact checks and any extra checks passed as ``check_name=failing_rows``."""
    counts = count_fact_failures(fact).unpivot(
        [], list(FACT_CHECKS), "check_name", "failures"
    )
    if violations:
        failure_count = expr("count(*) AS failures")
        extra_counts = {name: df.agg(failure_count) for name, df in violations.items()}
        counts = counts.unionByName(union_labelled("check_name", **extra_counts))
    return counts.selectExpr(
        "*", "failures > 0 AS should_warn", "failures > 0 AS should_error"
    )
