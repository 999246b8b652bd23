"""Live ticks, hourly bars and quotes from a stream of overlapping intraday responses."""

from pyspark.sql import DataFrame

from tickloom.functions.epoch import utc_hour
from tickloom.jobs.ingest import screened_calls
from tickloom.operators.bars import hourly_bars
from tickloom.operators.payloads import chart_samples, screen_charts
from tickloom.operators.rows import repartition_if_underparallelized
from tickloom.operators.ticks import (
    MAX_TICK_AGE_MS,
    deduplicate_ticks,
    get_latest_quotes,
)
from tickloom.sources.tables import KeyedTable
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.live import (
    DownstreamUpdater,
    StreamingTable,
    build_comparison_condition,
    upsert_if_preferred,
    merge_with_stored,
)


def live_ticks(
    responses: DataFrame, warehouse: Warehouse, max_age_ms: int = MAX_TICK_AGE_MS
) -> StreamingTable:
    """Deduplicate ticks, keeping the earliest fetch of each, and quarantine invalid responses.

    Writes are append-only while responses arrive in order. If an earlier fetch arrives late,
    its ticks replace the duplicates already stored from later fetches.
    """

    def process_batch(batch_df: DataFrame) -> None:
        _upsert_ticks(
            batch_df, warehouse.ticks, warehouse.rejected_by_tick_stream, max_age_ms
        )

    return StreamingTable(warehouse.ticks, responses, process_batch)


def live_hourly_bars(
    responses: DataFrame, warehouse: Warehouse, max_age_ms: int = MAX_TICK_AGE_MS
) -> StreamingTable:
    """Maintain hourly bars per coin, recomputing affected hours from deduplicated ticks."""
    ticks = warehouse.bar_ticks
    bars = warehouse.hourly_bars

    def rebuild_bars(new_ticks: DataFrame) -> None:
        affected_keys = new_ticks.select(
            "coin_id", utc_hour("timestamp").alias("hour_ts")
        ).distinct()
        bars.upsert(
            hourly_bars(merge_with_stored(ticks, new_ticks)).join(
                affected_keys, bars.key, "semi"
            )
        )

    def process_batch(batch_df: DataFrame) -> None:
        _upsert_ticks(
            batch_df, ticks, warehouse.rejected_by_bar_stream, max_age_ms, rebuild_bars
        )

    return StreamingTable(bars, responses, process_batch)


def live_quotes(responses: DataFrame, warehouse: Warehouse) -> StreamingTable:
    """Maintain each coin's latest quote and 24-hour change.

    A late-arriving response never overwrites a newer quote.
    """
    quotes = warehouse.quotes

    def process_batch(batch_df: DataFrame) -> None:
        # Spark cannot cache a batch that still carries the sort order of a streaming aggregate.
        quotes.upsert(batch_df.repartition("coin_id"))

    return StreamingTable(
        quotes, get_latest_quotes(screen_charts(responses)), process_batch
    )


def _upsert_ticks(
    batch_df: DataFrame,
    ticks: KeyedTable,
    quarantine: KeyedTable,
    max_age_ms: int,
    derive: DownstreamUpdater | None = None,
) -> None:
    with screened_calls(
        repartition_if_underparallelized(batch_df), quarantine
    ) as valid_responses:
        incoming_ticks = deduplicate_ticks(chart_samples(valid_responses), max_age_ms)
        upsert_if_preferred(
            ticks,
            incoming_ticks,
            build_comparison_condition(["fetched_at", "fetch_id"], "<"),
            derive,
        )
