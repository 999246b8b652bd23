"""Live polling metrics: hourly feed health and polling sessions per coin.

A redelivered response keeps its original ``fetched_at``. However late it arrives, it can be
deduplicated by looking up that timestamp in the ledger, so executors need no per-call state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.functions.epoch import DAY_MS, utc_hour
from tickloom.operators import feeds
from tickloom.operators.payloads import HTTP_OK, screen_charts
from tickloom.operators.rows import repartition_if_underparallelized
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.live import (
    ANY_DAY,
    StreamingTable,
    upsert_if_preferred,
    merge_with_stored,
)


def live_feed_health(responses: DataFrame, warehouse: Warehouse) -> StreamingTable:
    """Maintain hourly counts of calls, rate limits, failures, bad payloads and coins without data."""
    calls_table = warehouse.call_outcomes
    health_table = warehouse.feed_health

    def recompute_hourly_health(new_calls: DataFrame) -> None:
        affected_hours = new_calls.select(
            utc_hour("fetched_at").alias("hour_ts")
        ).distinct()
        hourly_health = feeds.summarize_hourly_health(
            merge_with_stored(calls_table, new_calls)
        )
        health_table.upsert(hourly_health.join(affected_hours, "hour_ts", "semi"))

    def apply_batch(batch_df: DataFrame) -> None:
        outcomes = feeds.call_outcomes(
            screen_charts(repartition_if_underparallelized(batch_df))
        )
        upsert_if_preferred(
            calls_table, outcomes.distinct(), derive=recompute_hourly_health
        )

    return StreamingTable(health_table, responses, apply_batch)


def live_poll_sessions(
    responses: DataFrame, warehouse: Warehouse, gap_ms: int = feeds.SESSION_GAP_MS
) -> StreamingTable:
    """Sessionize successful calls per coin, including open sessions; a late call may merge two."""
    polls_table = warehouse.polls
    sessions_table = warehouse.poll_sessions

    def update_sessions(new_polls: DataFrame) -> None:
        spans = feeds.aggregate_call_spans(new_polls, gap_ms)
        earliest_starts = spans.groupBy("coin_id").agg(
            F.min("first_fetched_at").alias("earliest")
        )
        first_day = (new_polls.agg(F.min("fetched_at")).first()[0] - gap_ms) // DAY_MS
        candidate_sessions = (
            sessions_table.read_between(first_day, ANY_DAY)
            .join(earliest_starts, "coin_id")
            .filter(col("earliest") - col("last_fetched_at") < gap_ms)
            .drop("earliest")
        )
        merged_sessions = feeds.sessionize_spans(
            spans.unionByName(candidate_sessions), gap_ms
        )
        # Counts are additive, so skip replays by using the next ledger version as an idempotency key.
        sessions_table.upsert(
            merged_sessions, polls_table.version() + 1, removed=candidate_sessions
        )

    def apply_batch(batch_df: DataFrame) -> None:
        upsert_if_preferred(polls_table, batch_df.distinct(), derive=update_sessions)

    successful_calls = responses.filter(col("http_status") == HTTP_OK).select(
        *polls_table.columns
    )
    return StreamingTable(sessions_table, successful_calls, apply_batch)
