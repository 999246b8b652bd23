"""Pack documents into fixed-length training sequences by concatenating and splitting their tokens.

The first pass tokenizes each partition, records each document's token offset within it, and
materializes the result so that offsets stay stable if an executor is lost. A prefix sum over the
partition totals gives each partition's offset in the global token stream. The second pass splits
that stream at every multiple of the sequence length. No tokens are shuffled, and only the last
sequence can be incomplete.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)

from tickloom.llm.arrays import (
    as_buffer,
    to_binary_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from tickloom.llm.texts import map_in_chunks
from tickloom.llm.tokenizing import ID_TYPE, Encoder
from tickloom.sources.scratch import materialize

SEQUENCE_LENGTH = 2048
END_ID = 1


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per segment.

    Each row has ``doc_id``, ``start`` (token offset within the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` within that sequence, and ``ids`` as little-endian
    32-bit integers. ``tokenizer_path`` points to a tokenizer file. Documents keep their input
    partition order, and each is terminated with ``end_id``.

    A null or empty text produces only ``end_id``, and a long text spans multiple sequences.
    Duplicate rows and rows with null IDs are packed too. Other columns are ignored, and empty
    input returns no rows.
    """
    if length < 1:
        raise ValueError("a sequence needs room for a token")
    spark = docs.sparkSession
    encoder = Encoder.load(spark, tokenizer_path)
    stored_type = np.min_scalar_type(max(encoder.vocabulary_size, end_id))
    doc_id_ddl = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    tokenized = map_in_chunks(
        docs.select("doc_id", col("text").cast("binary")),
        partial(_tokenize_partition, encoder, end_id, stored_type),
        f"{doc_id_ddl}, part INT, preceding BIGINT, doc_tokens BIGINT, ids BINARY",
    )
    tokenized = materialize(tokenized, "tokens")
    part_starts = spark.sparkContext.broadcast(_compute_partition_offsets(tokenized))
    return map_in_chunks(
        tokenized,
        partial(_split_at_sequence_boundaries, part_starts, length, stored_type),
        f"{doc_id_ddl}, start BIGINT, length BIGINT, doc_tokens BIGINT, "
        "sequence_id BIGINT, offset BIGINT, ids BINARY",
        column="ids",
    )


def assemble_sequences(
    segments: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Combine segments into rows of ``sequence_id``, ``n_tokens``, ``ids`` and ``boundaries``.

    An incomplete sequence is padded to ``length`` unless its token count is a power of two.
    """
    segment_struct = struct("offset", "doc_id", "start", "length", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(segment_struct)).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(
        ids, length * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenize_partition(
    encoder: Encoder,
    end_id: int,
    stored_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in batches:
        ids, bounds = encoder.encode(batch["text"])
        ids = np.insert(ids.astype(stored_type), bounds[1:], end_id)
        bounds = bounds + np.arange(len(bounds))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": np.full(len(bounds) - 1, partition_id, np.int32),
                "preceding": token_offset + bounds[:-1],
                "doc_tokens": np.diff(bounds),
                "ids": to_binary_array(ids, bounds * ids.itemsize).cast(pa.binary()),
            }
        )
        token_offset += len(ids)


def _compute_partition_offsets(tokenized: DataFrame) -> dict[int, int]:
    """Return each partition's global token offset, collecting only one total per partition."""
    totals = dict(sorted(tokenized.groupBy("part").sum("doc_tokens").collect()))
    return dict(
        zip(totals, lengths_to_offsets(np.array(list(totals.values()))).tolist())
    )


def _split_at_sequence_boundaries(
    part_starts: Broadcast,
    length: int,
    stored_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_tokens = batch["doc_tokens"].to_numpy()
        partition_offsets = [
            part_starts.value[partition_id]
            for partition_id in batch["part"].to_pylist()
        ]
        doc_starts = batch["preceding"].to_numpy() + partition_offsets
        doc_ends = doc_starts + doc_tokens
        n_segments = (doc_ends - 1) // length - doc_starts // length + 1
        doc_idx = owners(lengths_to_offsets(n_segments))
        sequence_ids = concat_ranges(doc_starts // length, n_segments)
        segment_starts = np.maximum(doc_starts[doc_idx], sequence_ids * length)
        lengths = (
            np.minimum(doc_ends[doc_idx], (sequence_ids + 1) * length) - segment_starts
        )
        ids = as_buffer(batch["ids"])[0].view(stored_type).astype(ID_TYPE)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": segment_starts - doc_starts[doc_idx],
                "length": lengths,
                "doc_tokens": doc_tokens[doc_idx],
                "sequence_id": sequence_ids,
                "offset": segment_starts - sequence_ids * length,
                "ids": to_binary_array(
                    ids, lengths_to_offsets(lengths) * ids.itemsize
                ).cast(pa.binary()),
            }
        )
