"""Logistic regression, pooled across coins, that predicts a large price move by the next daily row."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lead, lit

from tickloom.functions.measures import clamp, exceeds, relative_change
from tickloom.operators.indicators import coin_date_window, with_returns
from tickloom.schemas import DAY_KEY
from tickloom.sources.scratch import materialize

LARGE_MOVE_THRESHOLD = 0.05

# Features are centred near 0 for a typical coin and day, and nulls are imputed as 0.
_FEATURES = {
    "move_today": "ln(move + 0.002) + 4",
    "move_7": "ln(mean_move_7 + 0.002) + 4",
    "move_30": "ln(mean_move_30 + 0.002) + 4",
    "large_share": "ln((large_so_far + 0.5) / (moves_so_far - large_so_far + 2)) + 1.4",
    "day_range": "ln(abs(intraday_range_pct) + 0.002) + 3",
    "has_range": "double(intraday_range_pct IS NOT NULL)",
    "rsi_extremity": "abs(rsi_strength_14d - 50) / 50",
    "trend_gap": "5 * abs(try_divide(avg_price_7d, avg_price_30d) - 1)",
    "week_move": "5 * abs(price_return_7d_pct)",
}
_FEATURE_LIMIT = 5.0

# Floating-point summation order affects the last digits of a fit; round to keep reruns reproducible.
_WEIGHT_DIGITS = 6


def build_move_examples(
    indicators: DataFrame, threshold: float = LARGE_MOVE_THRESHOLD
) -> DataFrame:
    """Build features and a label for each day with a positive price and a non-null next price.

    Features use only the current and preceding rows to avoid look-ahead bias.
    """
    expanding_window = coin_date_window().rowsBetween(Window.unboundedPreceding, 0)
    moves_df = with_returns(indicators).withColumn(
        "move", F.expr("IF(abs(daily_return_pct) > 0.5, 0.5, abs(daily_return_pct))")
    )
    windowed_df = moves_df.select(
        "*",
        avg("move").over(coin_date_window().rowsBetween(-6, 0)).alias("mean_move_7"),
        avg("move").over(coin_date_window().rowsBetween(-29, 0)).alias("mean_move_30"),
        count("move").over(expanding_window).alias("moves_so_far"),
        count_if(col("move") > threshold).over(expanding_window).alias("large_so_far"),
        lead("price").over(coin_date_window()).alias("next_price"),
        lead("date").over(coin_date_window()).alias("next_date"),
    )
    next_move = F.abs(relative_change(col("next_price"), col("price")))
    return windowed_df.filter("price > 0 AND next_price IS NOT NULL").select(
        *DAY_KEY,
        "next_date",
        exceeds(next_move, lit(threshold)).alias("large_move"),
        *(
            clamp(F.expr(expr), _FEATURE_LIMIT).alias(name)
            for name, expr in _FEATURES.items()
        ),
    )


def fit_move_classifier(examples: DataFrame) -> Column:
    """Fit the classifier and return the large-move probability as an expression over feature columns.

    Falls back to a smoothed base rate if either class is missing from ``examples``.
    """
    n_positive, n_negative = examples.selectExpr(
        "count_if(large_move)", "count_if(NOT large_move)"
    ).first()
    if n_positive and n_negative:
        labelled_df = examples.withColumn("label", col("large_move").cast("double"))
        assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
        train_df = assembler.transform(labelled_df)
        model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(train_df)
        terms = [(model.intercept, "1"), *zip(model.coefficients, _FEATURES)]
    else:
        terms = [(math.log((n_positive + 1) / (n_negative + 1)), "1")]
    log_odds = " + ".join(
        f"{weight:.{_WEIGHT_DIGITS}f}D * {name}" for weight, name in terms
    )
    return F.expr(f"1 / (1 + exp(-({log_odds})))")


def predict_large_moves(
    indicators: DataFrame, split_date: date, threshold: float = LARGE_MOVE_THRESHOLD
) -> DataFrame:
    """Train on moves that ended before ``split_date`` and score the days on or after it."""
    examples = materialize(build_move_examples(indicators, threshold), "examples")
    probability = fit_move_classifier(examples.filter(col("next_date") < split_date))
    test_df = examples.filter(col("date") >= split_date)
    return test_df.select(*DAY_KEY, "large_move", probability.alias("probability"))
