"""Helpers for filtering by coin id, parsing user-entered coin lists and building business keys."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, btrim, col, expr, lit, split, transform

ALL_COINS = "ALL"

Coins = str | Collection[str] | None

# Characters trimmed from both ends of a list entry: space, tab and line breaks.
_WHITESPACE = " \t\r\n"


def filter_coins(df: DataFrame, coins: Coins) -> DataFrame:
    """Filter rows to the given coin or coins; ``None`` and ``"ALL"`` keep every row."""
    if coins is None or coins == ALL_COINS:
        return df
    return df.filter(
        col("coin_id").isin([coins] if isinstance(coins, str) else list(coins))
    )


def parse_coin_list(text: str) -> list[str] | None:
    """Parse a comma-separated list of coin ids, returning ``None`` for ``"ALL"``."""
    entries = [entry.strip(_WHITESPACE) for entry in text.split(",")]
    return None if entries == [ALL_COINS] else [entry for entry in entries if entry]


def split_coin_list(col_name: str) -> Column:
    """Split a column of comma-separated ids into trimmed, non-blank entries, keeping duplicates."""
    entries = transform(
        split(col_name, ","), lambda entry: btrim(entry, lit(_WHITESPACE))
    )
    return array_remove(entries, "")


def business_key() -> Column:
    """Build the ``coin_id|timestamp`` key that identifies a raw row in the change history."""
    return expr("concat(coin_id, '|', string(timestamp))")
