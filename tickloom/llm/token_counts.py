"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

Totals are additive. An insert adds a document's counts, a delete subtracts them, and an update does
both, so each batch processes only its own rows and the corpus is never recounted. Deltas are
partially aggregated before the shuffle, which reduces a skewed source to one row per task.

Batch ids start at 1. The new totals are published atomically with their batch id, so a batch that
is redelivered, or retried after a crash, is applied exactly once.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, zeroifnull

from tickloom.errors import DataQualityError, RunOutOfOrderError
from tickloom.llm.texts import apply_text_udf
from tickloom.llm.tokenizing import Encoder
from tickloom.sources.tables import StoredTable

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")
_COUNT_COLUMNS = ("n_docs", "n_bytes", "n_tokens")
TOTALS_SCHEMA = (
    "source STRING, lang STRING, tokenizer_version STRING, "
    "n_docs BIGINT, n_bytes BIGINT, n_tokens BIGINT"
)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count the bytes and tokens in each row using the tokenizer file at ``tokenizer_path``.

    Returns ``doc_id``, ``source``, ``lang``, ``tokenizer_version``, ``n_bytes`` and ``n_tokens``.
    Null and empty texts have no tokens, and long texts are not truncated. Duplicate rows and null
    ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    encoder = Encoder.load(docs.sparkSession, tokenizer_path)
    return docs.select(
        "doc_id",
        col("source").cast("string"),
        col("lang").cast("string"),
        lit(encoder.version).alias("tokenizer_version"),
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        apply_text_udf(docs, partial(_count_tokens_per_text, encoder), "BIGINT").alias(
            "n_tokens"
        ),
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Build positive deltas for inserted documents from the output of ``count_tokens``."""
    return _to_signed_counts(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build negative deltas for deleted documents from their previous counts."""
    return _to_signed_counts(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas for updated documents, whose source, language and tokenizer may also change."""
    return build_delete_deltas(before).unionByName(build_insert_deltas(after))


class TokenRollup:
    """Token totals persisted in a directory. A null source or language forms its own group."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, TOTALS_SCHEMA)

    def last_batch(self) -> int:
        """Return the id of the last committed batch, or 0 if there is none."""
        return self._table.last_mark()

    def totals(self, after_batch: int | None = None) -> DataFrame:
        """Return document, byte and token totals per non-empty group, optionally as of a batch."""
        return self._table.read(after_batch)

    def commit(self, batch_id: int, deltas: DataFrame) -> bool:
        """Apply a possibly empty batch of deltas. Return False if it was already committed.

        Raises ``RunOutOfOrderError`` if an earlier batch is missing, and ``DataQualityError`` if
        the batch subtracts counts that a group never had. The totals are unchanged in both cases.
        """
        next_batch_id = self.last_batch() + 1
        if not 1 <= batch_id <= next_batch_id:
            raise RunOutOfOrderError(
                f"batch {next_batch_id} is next, not batch {batch_id}"
            )
        if batch_id < next_batch_id:
            return False
        groups = self.totals().unionByName(deltas).groupBy(*GROUP_COLUMNS)
        summed = groups.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        nonzero_totals = summed.filter(
            " OR ".join(f"{name} != 0" for name in _COUNT_COLUMNS)
        )
        with self._table.draft(nonzero_totals) as draft:
            if (
                invalid_row := draft.read()
                .filter("n_docs <= 0 OR n_bytes < 0 OR n_tokens < 0")
                .first()
            ):
                raise DataQualityError(f"batch {batch_id} would leave {invalid_row}")
            draft.publish(batch_id)
        return True


def _to_signed_counts(counts: DataFrame, sign: int) -> DataFrame:
    signed_columns = (
        (sign * zeroifnull(name).cast("bigint")).alias(name) for name in _COUNT_COLUMNS
    )
    return counts.withColumn("n_docs", lit(1)).select(*GROUP_COLUMNS, *signed_columns)


def _count_tokens_per_text(encoder: Encoder, texts: pa.Array) -> pa.Array:
    return pa.array(np.diff(encoder.encode(texts)[1]))
