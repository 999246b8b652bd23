"""Landing zone for price API responses, stored as JSON Lines and partitioned by feed and run.

Files are stored in ``<landing>/<feed>/run=<yyyyMMddHHmmss>/``. Each line is one delivered response
in the ``RESPONSES`` schema. Its ``body`` is the raw response text, which may be malformed. A line
that is itself malformed indicates a corrupt file and fails the read.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tickloom import schemas
from tickloom.errors import NoInputFilesError
from tickloom.functions.epoch import as_utc, utc_literal
from tickloom.sources import files
from tickloom.sources.datasets import FILES_PER_BATCH, no_rows

CHART = "chart"
CANDLE = "candle"
INTRADAY = "intraday"

_PARTITIONED_RESPONSES_SCHEMA = f"{schemas.RESPONSES}, run STRING"


class LandingZone:
    """Reads and writes API responses in a landing directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def land(self, feed: str, responses_df: DataFrame) -> None:
        """Append responses to a feed, partitioned by run."""
        run_id = expr("left(translate(string(run_ts), '-: ', ''), 14)")
        writer = (
            responses_df.withColumn("run", run_id)
            .write.mode("append")
            .partitionBy("run")
        )
        writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        writer.json(f"{self.path}/{feed}")

    def read(self, feed: str, run_ts: datetime | None = None) -> DataFrame:
        """Read a feed's responses for one run or all runs. The result is empty if none exist."""
        if run_ts is None:
            return self._read_folder(f"{self.path}/{feed}")
        responses_df = self._read_folder(self._run_folder(feed, run_ts))
        return responses_df.filter(col("run_ts") == utc_literal(run_ts))

    def stream(self, feed: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a feed's responses as a file stream."""
        reader = self.spark.readStream.schema(_PARTITIONED_RESPONSES_SCHEMA)
        reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.json(f"{self.path}/{feed}/run=*", mode="FAILFAST").drop("run")

    def require_run(self, run_ts: datetime, *feeds: str) -> None:
        """Raise ``NoInputFilesError`` if none of the feeds has a directory for the run."""
        run_dirs = [self._run_folder(feed, run_ts) for feed in feeds]
        if not any(files.exists(self.spark, run_dir) for run_dir in run_dirs):
            raise NoInputFilesError(f"there is no {' and no '.join(run_dirs)}")

    def _run_folder(self, feed: str, run_ts: datetime) -> str:
        return f"{self.path}/{feed}/run={as_utc(run_ts):%Y%m%d%H%M%S}"

    def _read_folder(self, path: str) -> DataFrame:
        if not files.exists(self.spark, path):
            return no_rows(self.spark, schemas.RESPONSES)
        return (
            self.spark.read.schema(_PARTITIONED_RESPONSES_SCHEMA)
            .json(path, mode="FAILFAST")
            .drop("run")
        )
