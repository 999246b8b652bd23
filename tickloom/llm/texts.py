"""Helpers for splitting words and running vectorised functions on size-limited chunks of texts."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tickloom.llm.arrays import as_buffer, to_binary_array, chunk_ranges

CHUNK_BYTES = 2 << 20
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


class Words(NamedTuple):
    """A flat array of words as byte strings, with the offsets of each text's words."""

    values: pa.Array
    bounds: np.ndarray

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the codes and the vocabulary."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def append_terminator(
    strings: pa.Array, terminator: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``terminator`` to each string and return the byte buffer and offsets."""
    empty = pa.scalar(b"", pa.large_binary())
    separator = pa.scalar(terminator, pa.large_binary())
    strings = strings.cast(pa.large_binary()).fill_null(empty)
    return as_buffer(pc.binary_join_element_wise(strings, empty, separator))


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts on ASCII separators and lowercase A-Z. Null texts produce no words."""
    data, offsets = append_terminator(texts, separators[:1])
    lowered = data.tobytes().lower()
    in_word = lowered.translate(bytes(byte not in separators for byte in range(256)))
    boundaries = np.flatnonzero(np.diff(np.frombuffer(in_word, bool), prepend=False))
    words_and_gaps = to_binary_array(lowered, np.append(boundaries, len(lowered)))
    words = words_and_gaps.take(np.arange(0, len(boundaries), 2))
    return Words(words, np.searchsorted(boundaries, offsets) // 2)


def chunk_texts(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most ``size`` bytes; a longer text gets its own."""
    yield from (
        slice(start, stop) for start, stop in chunk_ranges(as_buffer(texts)[1], size)
    )
    # Python workers are reused and would otherwise hold freed Arrow memory during unrelated tasks.
    pa.default_memory_pool().release_unused()


def apply_text_udf(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    size: int = CHUNK_BYTES,
    column: str = "text",
) -> Column:
    """Apply ``func`` to a text column in chunks as an Arrow UDF, giving one value per row.

    Only the text bytes are sent to Python, so the other columns may have any name and type.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_texts(texts, size)]
        )

    _limit_arrow_batch_size(docs)
    return arrow_udf(apply_in_chunks, return_type)(col(column).cast("binary"))


def map_in_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    size: int = CHUNK_BYTES,
    column: str = "text",
) -> DataFrame:
    """Run ``mapInArrow`` with each partition split into chunks by the byte size of ``column``."""

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            batch[chunk]
            for batch in batches
            for chunk in chunk_texts(batch[column], size)
        )

    _limit_arrow_batch_size(df)
    return df.mapInArrow(apply_in_chunks, schema)


def _limit_arrow_batch_size(df: DataFrame) -> None:
    """Reduce the Arrow batch size unless the session already sets a limit.

    At Spark's default of 64 MB, copies of a text batch use hundreds of megabytes of off-heap
    memory. Evaluation is lazy, so the setting cannot be restored afterwards.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, _BATCH_BYTES)
