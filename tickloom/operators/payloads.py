"""Parse and validate API response bodies, and explode the valid ones into rows.

A chart body is an object with three series of ``[timestamp, value]`` points, and a candle body is
one series of ``[timestamp, open, high, low, close]`` points. Each body is parsed once, and its
series are aligned within the same row. This avoids a shuffle to join the series, and lets
validation and exploding run on streaming DataFrames too.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    expr,
    first,
    format_string,
    from_json,
    get,
    inline,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tickloom import schemas
from tickloom.functions.epoch import utc_date
from tickloom.operators.rows import (
    broadcast_if_small,
    prevent_inlining,
    get_max_row_per_key,
)

HTTP_OK = 200

# Maps each series in a chart body to its output column.
CHART_SERIES = {
    "prices": "price",
    "market_caps": "market_cap",
    "total_volumes": "volume",
}

_RESPONSE_COLUMNS = schemas.column_names(schemas.RESPONSES)
_CALL_COLUMNS = ("fetch_id", "coin_id", "fetched_at")
_SERIES_TYPE = "ARRAY<ARRAY<DOUBLE>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

# JSON integers are exact only below this (RFC 7493), so it is also the invalid-timestamp sentinel.
_TIMESTAMP_LIMIT = 2**53

# Zip series by position if their timestamps match; otherwise align them via timestamp-keyed maps.
_TIMESTAMPS_ALIGNED_EXPR = "prices_at = market_caps_at AND prices_at = total_volumes_at"
_ALIGNED_POINTS_EXPR = f"""
    IF(
        {_TIMESTAMPS_ALIGNED_EXPR},
        arrays_zip(prices, market_caps, total_volumes),
        map_values(map_zip_with(
            map_zip_with(
                map_from_arrays(prices_at, prices),
                map_from_arrays(market_caps_at, market_caps),
                (at, price, cap) -> named_struct('price', price, 'cap', cap)
            ),
            map_from_arrays(total_volumes_at, total_volumes),
            (at, pair, volume) ->
                named_struct('prices', pair.price, 'market_caps', pair.cap, 'total_volumes', volume)
        ))
    )
"""


def distinct_calls(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ``fetch_id`` and add the delivery count as ``deliveries``.

    Calling this before parsing shuffles the response bodies, which is only worthwhile when
    duplicates would otherwise be counted.
    """
    first_values = [
        first(name).alias(name) for name in responses.columns if name != "fetch_id"
    ]
    return responses.groupBy("fetch_id").agg(
        *first_values, expr("count(*) AS deliveries")
    )


def screen_charts(calls: DataFrame) -> DataFrame:
    """Parse and validate chart bodies.

    Adds ``fault``, which is null for valid calls. For those calls, ``row_times`` holds the
    timestamps common to all three series and ``row_<measure>`` holds the corresponding values.
    ``body`` is retained only for invalid calls.
    """
    fields = ", ".join(f"{name} {_SERIES_TYPE}" for name in CHART_SERIES)
    series_paths = {name: f"document.{name}" for name in CHART_SERIES}
    all_present_expr = " AND ".join(f"p.{name} IS NOT NULL" for name in CHART_SERIES)
    shared_points_expr = f"IF(fault IS NOT NULL OR {_TIMESTAMPS_ALIGNED_EXPR}, NULL, filter({_ALIGNED_POINTS_EXPR}, p -> {all_present_expr}))"
    validated = _validate_series(
        _parse_json_body(calls, f"STRUCT<{fields}>", "prices"),
        series_paths,
        point_size=2,
    )
    return validated.withColumn("shared", expr(shared_points_expr)).selectExpr(
        "* EXCEPT (shared)",
        "coalesce(transform(shared.prices, p -> bigint(p[0])), prices_at) AS row_times",
        *(
            f"transform(coalesce(shared.{name}, {name}), p -> get(p, 1)) AS row_{measure}"
            for name, measure in CHART_SERIES.items()
        ),
    )


def screen_candles(calls: DataFrame) -> DataFrame:
    """Parse and validate candle bodies. See ``screen_charts`` for ``fault`` and ``row_times``."""
    validated = _validate_series(
        _parse_json_body(calls, _SERIES_TYPE), {"candles": "document"}, point_size=5
    )
    return validated.withColumnRenamed("candles_at", "row_times")


def drop_series_columns(validated: DataFrame) -> DataFrame:
    """Drop the nested chart series, which are over four times the size of the extracted rows."""
    return validated.drop(*CHART_SERIES, *(f"{name}_at" for name in CHART_SERIES))


def _validate_series(
    parsed: DataFrame, series_paths: Mapping[str, str], point_size: int
) -> DataFrame:
    """Add each series as a column, its timestamps as ``<series>_at``, and the call's ``fault``."""
    # Spark interprets lambdas but compiles array functions, so keep the lambda minimal.
    timestamp_lambda = (
        f"p -> coalesce(IF(size(p) = {point_size}, p[0], NULL), {_TIMESTAMP_LIMIT}D)"
    )
    invalid_point_expr = " OR ".join(
        f"greatest(array_max({name}_raw), -array_min({name}_raw)) >= {_TIMESTAMP_LIMIT} "
        f"OR {name}_raw != {name}_at"
        for name in series_paths
    )
    duplicate_ts_expr = " OR ".join(
        f"size(array_distinct({name}_at)) < size({name}_at)" for name in series_paths
    )
    fault_expr = f"""
        CASE WHEN NOT http_status <=> {HTTP_OK} THEN 'failed_call'
             WHEN document IS NULL OR {invalid_point_expr} THEN 'malformed'
             WHEN {duplicate_ts_expr} THEN 'repeated_timestamp'
        END
    """
    return (
        parsed.selectExpr(
            "*",
            *(
                f"coalesce({path}, array()) AS {name}"
                for name, path in series_paths.items()
            ),
        )
        .selectExpr(
            "*",
            *(
                f"transform({name}, {timestamp_lambda}) AS {name}_raw"
                for name in series_paths
            ),
        )
        .selectExpr(
            "*",
            *(
                f"TRY_CAST({name}_raw AS ARRAY<LONG>) AS {name}_at"
                for name in series_paths
            ),
        )
        .selectExpr("*", prevent_inlining(fault_expr, "fault"))
        .withColumn("body", expr("IF(fault IS NULL, NULL, body)"))
        .drop("document", *(f"{name}_raw" for name in series_paths))
    )


def _parse_json_body(
    calls: DataFrame, document_type: str, sentinel_field: str | None = None
) -> DataFrame:
    """Parse ``body`` into ``document``, or null unless it is exactly one JSON value of that type.

    The parser ignores trailing content, so the body is parsed in an array between two sentinels.
    Each holds the body's hash, as a bare series or under ``sentinel_field``. A body cannot feasibly
    contain its own hash, so it cannot close the array or open another without being detected.
    """
    body_hash = shiftrightunsigned(xxhash64("body"), 12)
    sentinel = format_string(
        f'{{"{sentinel_field}":[[%d]]}}' if sentinel_field else "[[%d]]", body_hash
    )
    wrapped = concat(
        lit('{"documents":['), concat_ws(",", sentinel, "body", sentinel), lit("]}")
    )
    wrapper_schema = f"documents ARRAY<{document_type}>, unparsed STRING"
    parsed = calls.select(
        "*", inline(array(from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)))
    )
    field_path = f".{sentinel_field}" if sentinel_field else ""
    first_hash, last_hash = (
        expr(f"get(get(get(documents, {index}){field_path}, 0), 0)") for index in (0, 2)
    )
    is_well_formed = (
        expr("unparsed IS NULL AND size(documents) = 3")
        & (first_hash == body_hash)
        & (last_hash == body_hash)
    )
    return parsed.select(
        *calls.columns, when(is_well_formed, get("documents", 1)).alias("document")
    )


def point_value_expr(point: str, index: int = 1) -> str:
    """Build SQL for a point's value at ``index``. Double overflows, such as 1e400, become null."""
    return _finite_or_null_expr(f"{point}[{index}]")


def _finite_or_null_expr(value: str) -> str:
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def get_unusable_calls(validated: DataFrame) -> DataFrame:
    """Return distinct invalid calls with the original body and rejection reason (``verdict``)."""
    rejected = validated.filter("fault IS NOT NULL")
    return rejected.selectExpr(*_RESPONSE_COLUMNS, "fault AS verdict").distinct()


def verdicts(validated: DataFrame) -> DataFrame:
    """Return one row per call with its delivery count, ``verdict`` and, if valid, row count."""
    results = validated.selectExpr(
        *_RESPONSE_COLUMNS,
        "coalesce(fault, IF(size(row_times) = 0, 'no_rows', 'ok')) AS verdict",
        "IF(fault IS NULL, bigint(size(row_times)), NULL) AS row_count",
    )
    return distinct_calls(results)


def get_latest_usable_calls(validated: DataFrame) -> DataFrame:
    """Return the latest valid call for each coin, deduplicated.

    The latest call and its delivery count are found from the identifying columns alone, so full
    rows are only deduplicated for redelivered calls.
    """
    valid_calls = validated.filter("fault IS NULL")
    delivery_counts = valid_calls.groupBy(*_CALL_COLUMNS).agg(
        expr("count(*) AS copies")
    )
    latest_ids = get_max_row_per_key(
        delivery_counts, ["coin_id"], ["fetched_at", "fetch_id", "copies"]
    )
    latest_calls = valid_calls.join(
        broadcast_if_small(latest_ids.select("fetch_id", "copies")), "fetch_id"
    )
    redelivered = latest_calls.filter("copies > 1").dropDuplicates(["fetch_id"])
    return latest_calls.filter("copies = 1").unionByName(redelivered).drop("copies")


def with_aligned_points(validated: DataFrame) -> DataFrame:
    """Return valid chart calls with series aligned by timestamp in ``points``; gaps are null."""
    return validated.filter("fault IS NULL").withColumn(
        "points", expr(_ALIGNED_POINTS_EXPR)
    )


def chart_samples(validated: DataFrame, rows_kept: int | None = None) -> DataFrame:
    """Explode valid chart calls into one row per timestamp common to all three series.

    If ``rows_kept`` is set, keep only that many of each call's latest rows.
    """
    valid_calls = validated.filter("fault IS NULL")
    measures = CHART_SERIES.values()
    zip_expr = f"arrays_zip(row_times, {', '.join(f'row_{name}' for name in measures)})"
    points = _explode_points(
        valid_calls, f"inline_outer({zip_expr})", "row_times", rows_kept
    )
    samples = points.filter("row_times IS NOT NULL").selectExpr(
        *_CALL_COLUMNS,
        "row_times AS timestamp",
        *(f"{_finite_or_null_expr(f'row_{name}')} AS {name}" for name in measures),
    )
    return samples.withColumn("date", utc_date("timestamp"))


def explode_candles(validated: DataFrame, rows_kept: int | None = None) -> DataFrame:
    """Explode valid calls into one row per candle.

    If ``rows_kept`` is set, keep only that many of each call's latest rows.
    """
    valid_calls = validated.filter("fault IS NULL")
    points = _explode_points(
        valid_calls, "explode_outer(candles) AS point", "point[0]", rows_kept
    )
    measures = enumerate(schemas.CANDLE_MEASURES, start=1)
    candles = points.filter("point IS NOT NULL").selectExpr(
        *_CALL_COLUMNS,
        "bigint(point[0]) AS timestamp",
        *(f"{point_value_expr('point', index)} AS {name}" for index, name in measures),
    )
    return candles.withColumn("date", utc_date("timestamp"))


def find_unaligned_timestamps(validated: DataFrame) -> DataFrame:
    """Return the timestamps in valid chart calls that appear in some series but not all."""
    return (
        with_aligned_points(validated)
        .selectExpr("fetch_id", "coin_id", "inline_outer(points)")
        .filter(" OR ".join(f"{name} IS NULL" for name in CHART_SERIES))
        .selectExpr(
            "fetch_id",
            f"bigint(coalesce({', '.join(CHART_SERIES)})[0]) AS timestamp",
            "coin_id",
            *(
                f"{name} IS NOT NULL AS has_{measure}"
                for name, measure in CHART_SERIES.items()
            ),
        )
        .filter("timestamp IS NOT NULL")
        .distinct()
    )


def _explode_points(
    valid_calls: DataFrame, generator_expr: str, time_expr: str, rows_kept: int | None
) -> DataFrame:
    """Explode each call's points, computing the ``rows_kept`` cutoff within the call's own row.

    ``generator_expr`` should be an outer generator. Otherwise, Spark evaluates the array a second
    time to check whether it is empty.
    """
    if rows_kept is None:
        return valid_calls.selectExpr(*_CALL_COLUMNS, generator_expr)
    with_cutoff = valid_calls.withColumn(
        "cut", expr(f"get(sort_array(row_times, false), {rows_kept:d})")
    )
    return with_cutoff.selectExpr(*_CALL_COLUMNS, "cut", generator_expr).filter(
        f"cut IS NULL OR {time_expr} > cut"
    )
