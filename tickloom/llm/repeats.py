"""Suffix-array deduplication: remove every byte of any long substring that occurs more than once.

1. Texts are split into phrases at content-defined anchors (see ``phrases``). Only suffixes that
   start at an anchor are sorted, which reduces the input to one in 66 without missing any repeat.
2. Spark ranks these suffixes by prefix doubling until they are unique or reach the end of their
   core (see ``prefix_doubling``). Most of a corpus is discarded in the first sort.
3. A final sort extends the remaining suffixes to the length threshold. It groups equal cores with
   their context bytes to determine, for every byte, whether its window is repeated.

Phrases and the context around a core are compared by 64-bit hashes. Two windows produce a false
match only if there is a hash collision in every part where they differ.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from tickloom.llm import arrays
from tickloom.llm.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
    hash_spans,
)
from tickloom.llm.documents import (
    document_key,
    broadcast_if_small,
    join_on_document_key,
    unique_column_name,
)
from tickloom.llm.phrases import WindowSizes, find_anchors
from tickloom.llm.prefix_doubling import find_shared_prefixes
from tickloom.llm.texts import map_in_chunks
from tickloom.llm.units import BYTES, WORDS, TextUnit
from tickloom.sources.scratch import Materializer, materialize, workspace

MIN_REPEAT_BYTES = 400
# More than 50 words. That many short words can total well under 400 bytes.
MIN_REPEAT_WORDS = 51

_CORE_KEY_COLUMNS = ("rank", "span", "rest")
_CORES_SCHEMA = "rank BIGINT, span INT, rest BIGINT, origin BIGINT, start INT, depth INT, around BINARY"
_SPANS_TYPE = "ARRAY<STRUCT<start INT, stop INT>>"
# Each task assigns anchor ids starting from its own multiple of 2 ** 40.
_TASK_BITS = 40
# Context bytes are processed in chunks, since each byte needs several temporary 64-bit values.
_CONTEXT_BYTES = 1 << 19
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, min_words: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes per row.

    A UTF-8 byte is removed if it is part of a substring of ``min_bytes`` bytes that also occurs at
    another position, in the same text or another. All occurrences are removed. A span has ``start``
    and ``stop`` byte offsets and may split a multi-byte character.

    If ``min_words`` is set, a second search adds ``passages``: the byte spans that
    ``remove_repeats`` would remove at that many ``WORDS``. These are reported but not removed.

    Null texts are treated as empty, and long texts are not truncated. Duplicate rows count as
    repeats of each other and are all returned; a null id is treated like any other. Other columns
    are ignored, and empty input returns no rows.
    """
    docs = docs.select("doc_id", "text")
    joined = join_on_document_key(
        docs, _find_spans_by_key(docs, "spans", min_bytes, BYTES), "left"
    )
    passage_cols = []
    if min_words is not None:
        joined = join_on_document_key(
            joined, _find_spans_by_key(docs, "spelled", min_words, WORDS), "left"
        )
        passage_cols = [
            coalesce(_to_text_spans("spelled", WORDS), array()).alias("passages")
        ]
    return joined.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        coalesce(_kept_bytes("spans", BYTES, whole_characters=False), lit(b"")).alias(
            "kept"
        ),
        *passage_cols,
    )


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_REPEAT_BYTES, unit: TextUnit = BYTES
) -> DataFrame:
    """Remove repeated spans (see ``find_repeated_spans``) from ``text``, preserving all columns.

    A character is removed if any of its bytes is. Documents left empty by the removal are dropped;
    documents without repeats are unchanged, even if their text is null or empty.

    With the unit ``WORDS``, a repeat is ``min_length`` words delimited by ASCII whitespace,
    ignoring spacing and ASCII case, and is removed from its first word to its last. A run of over
    32 bytes, as in a script without spaces, is compared byte by byte, with eight bytes counting as
    one word.
    """
    spans_col = unique_column_name(docs, "spans")
    # Wrapping the expression in a generator prevents Spark from re-evaluating it for the filter.
    text = explode(
        array(_kept_bytes(spans_col, unit, whole_characters=True).cast("string"))
    )
    joined = join_on_document_key(
        docs, _find_spans_by_key(docs, spans_col, min_length, unit), "left"
    )
    deduplicated = joined.withColumn("text", text)
    return deduplicated.filter(isnull(spans_col) | (col("text") != "")).drop(spans_col)


def _find_spans_by_key(
    docs: DataFrame, output_col: str, min_length: int, unit: TextUnit
) -> DataFrame:
    """Return the repeated spans, as encoded-text offsets, per document ``key`` that has repeats."""
    windows = WindowSizes(min_length * unit.width)
    texts = docs.filter(octet_length("text") >= min_length).select(
        document_key().alias("key"), col("text").cast("binary")
    )
    with workspace(docs.sparkSession, "repeats") as materializer:
        key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"
        phrases_schema = (
            f"{key_ddl}, origin BIGINT, symbols ARRAY<BIGINT>, reaches ARRAY<INT>"
        )
        parsed = materializer(
            map_in_chunks(texts, partial(_parse_phrases, unit, windows), phrases_schema)
        )
        # Two copies of a duplicate row suffice to find its repeats, and keep joins on key linear.
        min_max_origins = array_distinct(array(F.min("origin"), F.max("origin"))).alias(
            "two"
        )
        origins = (
            parsed.groupBy("key")
            .agg(min_max_origins)
            .select("key", explode("two").alias("origin"))
        )

        shared = find_shared_prefixes(parsed, materializer).groupBy("origin")
        shared = shared.agg(
            collect_list(struct("place", "span", "rank")).alias("suffixes")
        )
        shared = materializer(shared.join(origins, "origin"))
        candidates = texts.join(
            broadcast_if_small(shared.select("key")), "key", "left_semi"
        )
        candidates = candidates.dropDuplicates(["key"])
        cores = candidates.join(shared, "key").select("origin", "text", "suffixes")
        cores = map_in_chunks(
            cores, partial(_extract_cores, unit, windows), _CORES_SCHEMA
        )
        spans = _merge_intervals(
            _find_repeated_windows(cores, windows, materializer)
        ).join(origins, "origin")
        spans = materialize(
            spans.select("key", "spans").dropDuplicates(["key"]), "repeated-spans"
        )
    return broadcast_if_small(spans, size("spans")).withColumnRenamed(
        "spans", output_col
    )


def _parse_phrases(
    unit: TextUnit, windows: WindowSizes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's first anchor id, and the hash and reach of each anchor's phrase.

    Texts without anchors contain no windows and are skipped to keep the ids unique.
    """
    origin = TaskContext.get().partitionId() << _TASK_BITS
    for batch in batches:
        data, offsets = unit.spell(batch["text"])
        anchors = find_anchors(data, offsets, windows)
        stops = np.where(
            anchors.reach > 0, np.roll(anchors.position, -1), anchors.position
        )
        symbols = hash_spans(data, anchors.position, stops)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "origin": origin + anchors.bounds[:-1],
                "symbols": arrays.to_list_array(symbols, anchors.bounds),
                "reaches": arrays.to_list_array(
                    anchors.reach.astype(np.int32), anchors.bounds
                ),
            }
        ).filter(np.diff(anchors.bounds) > 0)
        origin += len(symbols)


def _extract_cores(
    unit: TextUnit, windows: WindowSizes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the fields that distinguish each shared suffix's windows from others of the same rank.

    ``rest`` is the hash of the part of the core after the ranked phrases. The first window begins
    at ``start``, and ``depth`` is the anchor's byte offset within it. ``around`` is the context:
    the text covered by all the windows, excluding the core.
    """
    for batch in batches:
        data, offsets = unit.spell(batch["text"])
        anchors = find_anchors(data, offsets, windows)
        suffixes = batch["suffixes"].flatten()
        text_idx = owners(
            lengths_to_offsets(batch["suffixes"].value_lengths().to_numpy())
        )
        anchor_idx = anchors.bounds[text_idx] + suffixes.field("place").to_numpy()
        has_windows = anchors.n_windows[anchor_idx] > 0
        suffixes = suffixes.filter(has_windows)
        text_idx = text_idx[has_windows]
        anchor_idx = anchor_idx[has_windows]

        core_start = anchors.position[anchor_idx]
        start = anchors.first_window[anchor_idx]
        core_stop = core_start + windows.core
        ranked_stop = anchors.position[anchor_idx + suffixes.field("span").to_numpy()]
        left_len = core_start - start
        right_len = (
            start + anchors.n_windows[anchor_idx] - 1 + windows.length - core_stop
        )
        context_ranges = np.column_stack([start, core_stop]), np.column_stack(
            [left_len, right_len]
        )
        context = _gather_ranges(data, *(arr.ravel() for arr in context_ranges))
        yield pa.record_batch(
            {
                "rank": suffixes.field("rank"),
                "span": suffixes.field("span"),
                "rest": hash_spans(data, ranked_stop, core_stop),
                "origin": batch["origin"].take(text_idx),
                "start": (start - offsets[text_idx]).astype(np.int32),
                "depth": left_len.astype(np.int32),
                "around": arrays.to_binary_array(
                    context, lengths_to_offsets(left_len + right_len)
                ).cast(pa.binary()),
            }
        )


def _gather_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    chunks = (
        slice(*bounds)
        for bounds in arrays.chunk_ranges(lengths_to_offsets(lengths), _CONTEXT_BYTES)
    )
    return np.concatenate(
        [
            data[:0],
            *(data[concat_ranges(starts[chunk], lengths[chunk])] for chunk in chunks),
        ]
    )


def _find_repeated_windows(
    cores: DataFrame, windows: WindowSizes, materializer: Materializer
) -> DataFrame:
    """Return the ``origin``, ``start`` and ``stop`` of intervals in which every window is repeated.

    A frequent core spans many batches and tasks. Each batch emits its distinct windows for that
    core once, and these are then counted across batches.
    """
    sorted_cores = cores.repartitionByRange(
        *_CORE_KEY_COLUMNS, "origin", "start"
    ).sortWithinPartitions(*_CORE_KEY_COLUMNS)
    compared = map_in_chunks(
        sorted_cores,
        partial(_compare_windows, windows),
        "origin BIGINT, start INT, stop INT, core BIGINT, window BIGINT",
        size=_CONTEXT_BYTES,
        column="around",
    )
    compared = materializer(compared)
    n_occurrences = count("*").over(Window.partitionBy("core", "window"))
    cross_batch = (
        compared.filter("window IS NOT NULL")
        .withColumn("times", n_occurrences)
        .filter("times > 1")
    )
    within_batch = compared.filter("window IS NULL")
    return within_batch.unionByName(cross_batch.drop("times")).select(
        "origin", "start", "stop"
    )


def _compare_windows(
    windows: WindowSizes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cores in batches:
        duplicates, batch = _resolve_exact_duplicates(cores, windows)
        yield duplicates

        key_arrays = [
            batch[column].to_numpy().astype(np.int64) for column in _CORE_KEY_COLUMNS
        ]
        row_idx, shift, window_hashes = _hash_windows(batch, windows)
        group_ids = (np.cumsum(run_start_mask(*key_arrays)) - 1)[row_idx]
        codes = pa.array(
            window_hashes + group_ids * np.int64(_HASH_MULTIPLIER >> 1 | 1)
        ).dictionary_encode()
        codes = codes.indices.to_numpy()
        origin = batch["origin"].to_numpy()[row_idx]
        start = batch["start"].to_numpy()[row_idx] + shift
        stop = start + windows.length

        is_repeated = np.bincount(codes)[codes] > 1
        runs = np.flatnonzero(run_start_mask(row_idx, is_repeated))
        first = runs[is_repeated[runs]]
        last = np.append(runs[1:], len(row_idx))[is_repeated[runs]] - 1
        nulls = pa.nulls(len(first), pa.int64())
        yield _build_interval_batch(
            origin[first], start[first], stop[last], nulls, nulls
        )

        edge_idx = np.flatnonzero((group_ids == 0) | (group_ids == group_ids[-1]))
        unique_idx = edge_idx[np.unique(codes[edge_idx], return_index=True)[1]]
        core_hashes = np.bitwise_xor.reduce(key_arrays)[row_idx[unique_idx]]
        yield _build_interval_batch(
            origin[unique_idx],
            start[unique_idx],
            stop[unique_idx],
            core_hashes,
            window_hashes[unique_idx],
        )


def _resolve_exact_duplicates(
    batch: pa.RecordBatch, windows: WindowSizes
) -> tuple[pa.RecordBatch, ...]:
    """Return the intervals of cores repeated with identical context, and the unresolved rows.

    A core is unresolved if its context varies, or if it is the first or last in the batch and so
    may continue in other batches.
    """
    is_group_start = run_start_mask(
        *(batch[column].to_numpy() for column in _CORE_KEY_COLUMNS)
    )
    group_ids = np.cumsum(is_group_start) - 1
    context = batch["around"]
    context_changed = run_start_mask(batch["depth"].to_numpy())
    context_changed[1:] |= pc.not_equal(context[1:], context[:-1]).to_numpy(
        zero_copy_only=False
    )
    is_unresolved = np.bincount(group_ids, context_changed & ~is_group_start) > 0
    is_unresolved[[0, -1]] = True

    is_duplicate = (~is_unresolved & (np.bincount(group_ids) > 1))[group_ids]
    origin = batch["origin"].to_numpy()[is_duplicate]
    start = batch["start"].to_numpy()[is_duplicate]
    stop = start + pc.binary_length(context).to_numpy()[is_duplicate] + windows.core
    nulls = pa.nulls(len(start), pa.int64())
    return _build_interval_batch(origin, start, stop, nulls, nulls), batch.filter(
        is_unresolved[group_ids]
    )


def _build_interval_batch(
    origin: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    core_hashes: np.ndarray | pa.Array,
    window_hashes: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    columns = [
        origin,
        start.astype(np.int32),
        stop.astype(np.int32),
        core_hashes,
        window_hashes,
    ]
    return pa.record_batch(columns, names=["origin", "start", "stop", "core", "window"])


def _hash_windows(
    batch: pa.RecordBatch, windows: WindowSizes
) -> tuple[np.ndarray, ...]:
    """Return each window's row index, offset in that row, and rolling hash of depth and context."""
    context, offsets = arrays.as_buffer(batch["around"])
    width = windows.length - windows.core
    n_windows = np.diff(offsets) - width + 1
    row_idx = owners(lengths_to_offsets(n_windows))
    starts = concat_ranges(offsets[:-1], n_windows)
    # Tabulation hashing: each byte adds a random number keyed by its value and anchor distance.
    table = np.random.PCG64(0).random_raw((2 * width + 1) * 256).view(np.int64)
    distance = concat_ranges(width - batch["depth"].to_numpy(), np.diff(offsets))
    prefix_sums = lengths_to_offsets(table[distance * 256 + context])
    return (
        row_idx,
        starts - offsets[row_idx],
        prefix_sums[starts + width] - prefix_sums[starts],
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals into a sorted ``spans`` array per ``origin``."""
    origin_window = Window.partitionBy("origin").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        origin_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = coalesce(col("start") > prev_max_stop, lit(True)).cast("int")
    span_id = F.sum("opens").over(
        origin_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_span_ids = intervals.withColumn("opens", is_span_start).withColumn(
        "number", span_id
    )
    span = struct(F.min("start").alias("start"), F.max("stop").alias("stop"))
    spans = with_span_ids.groupBy("origin", "number").agg(span.alias("span"))
    return spans.groupBy("origin").agg(sort_array(collect_list("span")).alias("spans"))


def _spans_to_array(spans: list[dict]) -> np.ndarray:
    return np.array([[*span.values()] for span in spans]).T


def _to_text_spans(spans_col: str, unit: TextUnit) -> Column:
    """Map encoded-text spans to byte spans of ``text``. Texts without spans stay in the JVM."""

    def map_spans(text: bytes, encoded_spans: list[dict]) -> list[tuple[int, int]]:
        starts, stops = unit.locate(text, *_spans_to_array(encoded_spans))
        return list(zip(starts.tolist(), stops.tolist()))

    def map_spans_batch(texts: pa.Array, encoded_spans: pa.Array) -> pa.Array:
        rows = zip(texts, encoded_spans.to_pylist())
        arrow_type = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
        return pa.array(
            [spans and map_spans(text.as_py(), spans) for text, spans in rows],
            arrow_type,
        )

    text = col("text").cast("binary")
    return arrow_udf(map_spans_batch, _SPANS_TYPE)(
        when(isnotnull(spans_col), text), spans_col
    )


def _kept_bytes(spans_col: str, unit: TextUnit, *, whole_characters: bool) -> Column:
    """Return the bytes of ``text`` outside the spans. Texts without spans stay in the JVM."""

    def remove_spans(text: bytes, spans: list[dict]) -> bytes:
        starts, stops = unit.locate(text, *_spans_to_array(spans))
        parts = (
            text[start:stop] for start, stop in zip([0, *stops], [*starts, len(text)])
        )
        if whole_characters:
            parts = (part.decode(errors="ignore").encode() for part in parts)
        return b"".join(parts)

    def remove_spans_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts, span_lists.to_pylist())
        return pa.array(
            [spans and remove_spans(text.as_py(), spans) for text, spans in rows],
            pa.binary(),
        )

    text = col("text").cast("binary")
    return coalesce(
        arrow_udf(remove_spans_batch, "BINARY")(
            when(isnotnull(spans_col), text), spans_col
        ),
        text,
    )
