"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import temporarily_enable_conf
from tickloom.sources.files import UniqueDirectory

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{_get_local_root().name}"


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tickloom-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique shared path. It is not cleaned up because results are read from it lazily."""
    return UniqueDirectory(spark, get_shared_root(spark), purpose).path


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield the path of a unique shared directory that is deleted on exit."""
    temp_dir = UniqueDirectory(spark, get_shared_root(spark), purpose)
    try:
        yield temp_dir.path
    finally:
        temp_dir.remove()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame in shared storage to truncate lineage and survive executor loss."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose output is deleted when the context exits."""
    with temporary_folder(spark, purpose) as temp_dir:
        table_ids = count()
        yield lambda rows: _write_and_read_back(rows, f"{temp_dir}/{next(table_ids)}")


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    # Shuffle files are not reused after the write, so clean them up to free disk space.
    with temporarily_enable_conf(rows.sparkSession, _SHUFFLE_CLEANUP_KEY):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def partitioned_copy(rows: DataFrame, column: str) -> Iterator[DataFrame]:
    """Yield a temporary copy partitioned by ``column`` to enable partition pruning."""
    spark = rows.sparkSession
    with temporary_folder(spark, "partitioned") as temp_dir:
        rows.write.partitionBy(column).parquet(temp_dir)
        yield spark.read.schema(rows.schema).parquet(temp_dir)
