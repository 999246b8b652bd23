"""Jobs that build the validated fact table and the SCD Type 2 history from the raw tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tickloom.errors import DataQualityError
from tickloom.functions.coins import Coins, filter_coins
from tickloom.functions.epoch import utc_literal
from tickloom.operators.bars import drop_null_dates
from tickloom.operators.history import merge_scd2_versions
from tickloom.operators.indicators import daily_indicators, join_daily_inputs, fact_rows
from tickloom.operators.merging import (
    find_changed_coins,
    compute_fact_changes,
    compute_input_checksums,
)
from tickloom.operators.quality import count_fact_failures, repeated_keys
from tickloom.operators.rows import broadcast_if_small
from tickloom.schemas import CANDLE_MEASURES, MARKET_MEASURES, SAMPLE_KEY
from tickloom.session import cached, run_concurrently
from tickloom.sources.tables import HistoryTable, LogTable, StoredTable
from tickloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FactCheckResult:
    """Results of the data quality checks on a newly built fact table."""

    built_rows: int
    null_dates: int
    repeated_keys: int

    @property
    def passed(self) -> bool:
        """Whether the table passed all checks and can be published."""
        return not self.null_dates and not self.repeated_keys

    def require_passed(self) -> None:
        """Raise ``DataQualityError`` if any check failed."""
        if not self.passed:
            raise DataQualityError(
                f"the fact table has {self.null_dates} rows without a date "
                f"and {self.repeated_keys} repeated keys"
            )


def publish_if_valid(
    fact_df: DataFrame, table: StoredTable, run_ts: datetime | None = None
) -> FactCheckResult:
    """Write fact rows to a draft, validate it, and replace the table only if the checks pass."""
    with table.draft(fact_df) as draft:
        failure_counts = (
            count_fact_failures(draft.read())
            .select("not_null_date", "unique_coin_date")
            .first()
        )
        check_result = FactCheckResult(draft.row_count, *failure_counts)
        if not check_result.passed:
            log.error("%s stays as it is: %s", table.path, check_result)
        elif not table.has_reached(run_ts):
            draft.publish(run_ts)
    return check_result


def rebuild_indicators(
    market_df: DataFrame,
    ohlc_df: DataFrame,
    warehouse: Warehouse,
    coins: Coins = None,
    run_ts: datetime | None = None,
) -> None:
    """Rebuild the fact table for the selected coins and quarantine rows with a null date.

    Raises ``DataQualityError`` and leaves the stored fact table unchanged if validation fails.
    """
    market_df, ohlc_df = filter_coins(market_df, coins), filter_coins(ohlc_df, coins)
    check_result, *_ = run_concurrently(
        warehouse.spark,
        lambda: publish_if_valid(
            daily_indicators(market_df, ohlc_df), warehouse.indicators, run_ts
        ),
        lambda: warehouse.undated_market.replace(
            market_df.filter("date IS NULL"), run_ts
        ),
        lambda: warehouse.undated_ohlc.replace(ohlc_df.filter("date IS NULL"), run_ts),
    )
    check_result.require_passed()


def update_indicators(
    market_df: DataFrame, ohlc_df: DataFrame, warehouse: Warehouse, run_ts: datetime
) -> None:
    """Incrementally update the tracked fact table from a run's raw tables.

    Changed coins are detected with per-coin checksums, which take one scan and no shuffle of raw
    rows. Only those coins are compared day by day, and only the affected months are rewritten.
    """
    fact_table = warehouse.tracked_indicators
    checksum_table = warehouse.tracked_inputs
    if fact_table.has_reached(run_ts):
        return
    with checksum_table.draft(
        compute_input_checksums(market_df, ohlc_df)
    ) as checksum_draft:
        # A failure between the two writes leaves the checksums stale, so no coin is skipped then.
        in_sync = checksum_table.last_mark() == fact_table.last_mark()
        previous_df = (
            checksum_table.read()
            if in_sync
            else fact_table.read().select("coin_id").distinct()
        )
        changed_coins_df = broadcast_if_small(
            find_changed_coins(previous_df, checksum_draft.read())
        )
        existing_df, market_df, ohlc_df = (
            df.join(changed_coins_df, "coin_id", "semi")
            for df in (fact_table.read(), drop_null_dates(market_df), ohlc_df)
        )
        with cached(
            compute_fact_changes(
                existing_df, join_daily_inputs(market_df, ohlc_df), run_ts
            )
        ) as changes_df:
            fact_table.upsert(
                changes_df.filter("NOT removed"),
                run_ts,
                removed=changes_df.filter("removed"),
            )
        checksum_draft.publish(run_ts)


def merge_history(
    source_df: DataFrame,
    measures: Sequence[str],
    history: HistoryTable,
    run_ts: datetime,
) -> None:
    """Merge a run's full raw table into its history, unless the history is already up to date."""
    history.advance(
        merge_scd2_versions(history.open_versions(), source_df, measures, run_ts),
        run_ts,
    )


def snapshot_market(
    market_df: DataFrame, warehouse: Warehouse, run_ts: datetime
) -> None:
    """Merge a run's market table into its history and report duplicate source keys."""
    run_concurrently(
        warehouse.spark,
        lambda: merge_history(
            market_df, MARKET_MEASURES, warehouse.market_history, run_ts
        ),
        lambda: _report_duplicate_keys(
            market_df, warehouse.repeated_market_keys, run_ts
        ),
    )


def snapshot_ohlc(ohlc_df: DataFrame, warehouse: Warehouse, run_ts: datetime) -> None:
    """Merge a run's OHLC table into its history and report duplicate source keys."""
    run_concurrently(
        warehouse.spark,
        lambda: merge_history(ohlc_df, CANDLE_MEASURES, warehouse.ohlc_history, run_ts),
        lambda: _report_duplicate_keys(ohlc_df, warehouse.repeated_ohlc_keys, run_ts),
    )


def _report_duplicate_keys(
    source_df: DataFrame, report_table: LogTable, run_ts: datetime
) -> None:
    duplicates_df = repeated_keys(source_df, SAMPLE_KEY)
    report_table.append(duplicates_df.withColumn("run_ts", utc_literal(run_ts)), run_ts)


def build_validate_and_snapshot(
    market_df: DataFrame, ohlc_df: DataFrame, warehouse: Warehouse, run_ts: datetime
) -> FactCheckResult:
    """Build the fact table from all rows; if valid, publish it and update the history tables."""
    check_result = publish_if_valid(
        fact_rows(join_daily_inputs(market_df, ohlc_df)), warehouse.indicators, run_ts
    )
    if check_result.passed:
        run_concurrently(
            warehouse.spark,
            lambda: snapshot_market(market_df, warehouse, run_ts),
            lambda: snapshot_ohlc(ohlc_df, warehouse, run_ts),
        )
    return check_result
