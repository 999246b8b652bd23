"""Partitioned Parquet tables with atomic commits.

Spark's built-in overwrite deletes a partition before writing its replacement, and its append can
leave partial output. Here, each write is staged in a new directory under ``data/`` and committed by
creating the next versioned manifest under ``state/``, which lists each partition's directories.
Reads simply scan those directories. They are immutable, so a DataFrame stays valid after later
commits. Each table supports one writer at a time.

A write may carry a *watermark* (``mark``): its run timestamp or batch number. Watermarks let a
restarted job skip work that is already committed.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from tickloom.functions.epoch import DAY_MS, as_utc, utc_literal
from tickloom.schemas import column_names
from tickloom.session import cached
from tickloom.sources import files
from tickloom.sources.datasets import no_rows

Watermark = datetime | int | None

# Days per partition for tables with roughly one row per coin per day.
DAYS_PER_MONTH = 31

# New keys are appended to a partition as a new directory. At this limit, it is compacted instead.
_FOLDERS_PER_PARTITION = 16


def _watermark_to_int(mark: Watermark) -> int:
    if isinstance(mark, datetime):
        return (as_utc(mark) - datetime.min) // timedelta(microseconds=1)
    return mark or 0


def _create_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer that omits Hadoop's ``_SUCCESS`` marker, which the manifest makes redundant.

    Dictionary encoding is disabled for measure columns because their values rarely repeat.
    """
    measures = (name for name, dtype in rows.dtypes if dtype == "double")
    writer = rows.write.options(
        **{f"parquet.enable.dictionary#{name}": False for name in measures}
    )
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")


def _get_distinct_partitions(rows: DataFrame, partition: Column) -> set[int]:
    """Collect the distinct partition IDs of ``rows``. The date range bounds the result size."""
    return {part_id for (part_id,) in rows.select(partition).distinct().collect()}


@dataclass(frozen=True)
class TableSnapshot:
    """A table's state at one version: its high watermark and each partition's directories."""

    version: int = 0
    mark: int = 0
    partitions: dict[int, list[str]] = field(default_factory=dict)

    def folders(self, partitions: Iterable[int]) -> list[str]:
        """Return the directories of the given partitions, skipping partitions that do not exist."""
        return [
            name
            for part_id in sorted(partitions)
            for name in self.partitions.get(part_id, [])
        ]


@dataclass
class StagedWrite:
    """An uncommitted write that can be validated before it becomes visible in the table."""

    table: "StoredTable"
    row_count: int = 0
    folders: dict[int, str] = field(default_factory=dict)
    published: bool = False

    def read(self) -> DataFrame:
        """Read the staged rows."""
        return self.table.scan(self.folders.values())

    def publish(
        self, mark: Watermark = None, replacing: Collection[int] | None = None
    ) -> None:
        """Commit the rows atomically, overwriting the ``replacing`` partitions (all by default)."""
        snapshot = self.table.state()
        retained_ids = (
            () if replacing is None else snapshot.partitions.keys() - set(replacing)
        )
        partitions = {part_id: snapshot.partitions[part_id] for part_id in retained_ids}
        for part_id, name in self.folders.items():
            partitions[part_id] = [*partitions.get(part_id, []), name]
        high_watermark = max(snapshot.mark, _watermark_to_int(mark))
        manifest = json.dumps({"mark": high_watermark, "partitions": partitions})
        # Set this first: the data must be kept even if the commit's acknowledgement is lost.
        self.published = True
        files.create(
            self.table.spark, self.table.record_path(snapshot.version + 1), manifest
        )


class StoredTable:
    """A table that is updated by full overwrite and created on its first write."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = column_names(schema)
        self.partition: Column | int = 0
        self._seen = TableSnapshot()

    def state(self) -> TableSnapshot:
        """Return the latest snapshot.

        Uses exponential search from the last known version to avoid a directory listing.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self.record_path(version))

        known_version, step = self._seen.version, 1
        while not is_missing(known_version + step):
            step *= 2
        if step > 1:
            next_version = bisect_left(
                range(known_version + step),
                True,
                known_version + step // 2 + 1,
                key=is_missing,
            )
            self._seen = self._record(next_version - 1)
        return self._seen

    def version(self) -> int:
        """Return the number of commits, or 0 if the table does not exist."""
        return self.state().version

    def last_mark(self) -> int:
        """Return the highest committed watermark, or 0 if there is none."""
        return self.state().mark

    def holds(self, mark: Watermark) -> bool:
        """Return whether a write with exactly this watermark has been committed."""
        return bool(mark) and self._state_at(mark).mark == _watermark_to_int(mark)

    def has_reached(self, mark: Watermark) -> bool:
        """Return whether a write with this watermark or a later one has been committed."""
        return bool(mark) and self.last_mark() >= _watermark_to_int(mark)

    def has_passed(self, mark: Watermark) -> bool:
        """Return whether a write with a later watermark has been committed."""
        return self.last_mark() > _watermark_to_int(mark)

    def read(self, as_of: Watermark = None) -> DataFrame:
        """Read the latest snapshot, or time travel to the ``as_of`` watermark (inclusive)."""
        snapshot = self.state() if as_of is None else self._state_at(as_of)
        return self.scan(snapshot.folders(snapshot.partitions))

    def replace(
        self, rows: DataFrame, mark: Watermark = None, *, unless_empty: bool = False
    ) -> None:
        """Overwrite the table, unless it has already reached the watermark."""
        if self.has_reached(mark):
            return
        with self.draft(rows, self.partition) as staged:
            if staged.row_count or not unless_empty:
                staged.publish(mark)

    def superseded_folders(self) -> list[str]:
        """List directories left by old snapshots and killed writers, without deleting them."""
        snapshot = self.state()
        data_dir = f"{self.path}/data"
        active_dirs, candidates = set(snapshot.folders(snapshot.partitions)), []
        active_writes = {name.partition("/")[0] for name in active_dirs}
        for write_dir in files.names_in(self.spark, data_dir, r"write-\d+-[0-9a-f]+"):
            candidates += (
                self._partition_folders(write_dir).values()
                if write_dir in active_writes
                else [write_dir]
            )
        return [f"{data_dir}/{name}" for name in candidates if name not in active_dirs]

    @contextmanager
    def draft(
        self, rows: DataFrame, partition: Column | int = 0
    ) -> Iterator[StagedWrite]:
        """Stage rows in a new directory, which is deleted on exit if empty or uncommitted."""
        write_dir = files.UniqueDirectory(
            self.spark, f"{self.path}/data", f"write-{self.version() + 1:010}"
        )
        staged = StagedWrite(self)
        observation = Observation()
        rows = rows.selectExpr(*self.columns)
        count_expr = expr("count(*) AS rows")
        try:
            if isinstance(partition, int):
                _create_writer(rows.observe(observation, count_expr)).parquet(
                    write_dir.path
                )
                staged.folders = (
                    {partition: write_dir.name} if observation.get["rows"] else {}
                )
            else:
                rebalanced_df = rows.withColumn("part", partition).hint(
                    "rebalance", "part"
                )
                _create_writer(
                    rebalanced_df.observe(observation, count_expr)
                ).partitionBy("part").parquet(write_dir.path)
                staged.folders = self._partition_folders(write_dir.name)
            staged.row_count = observation.get["rows"] if staged.folders else 0
            yield staged
        finally:
            if not (staged.published and staged.folders):
                write_dir.remove()

    def scan(self, dir_names: Iterable[str]) -> DataFrame:
        """Read the given data directories of this table."""
        if paths := [f"{self.path}/data/{name}" for name in dir_names]:
            return self.spark.read.schema(self.schema).parquet(*paths)
        return no_rows(self.spark, self.schema)

    def record_path(self, version: int) -> str:
        """Return the manifest path for a table version."""
        return f"{self.path}/state/{version:010}.json"

    def _record(self, version: int) -> TableSnapshot:
        if not version:
            return TableSnapshot()
        manifest = json.loads(files.read_text(self.spark, self.record_path(version)))
        partitions = {
            int(part_id): names for part_id, names in manifest["partitions"].items()
        }
        return TableSnapshot(version, manifest["mark"], partitions)

    def _state_at(self, mark: Watermark) -> TableSnapshot:
        snapshot = self.state()
        watermark = _watermark_to_int(mark)
        if snapshot.mark <= watermark:
            return snapshot
        versions = range(1, snapshot.version)
        return self._record(
            bisect_right(versions, watermark, key=lambda v: self._record(v).mark)
        )

    def _partition_folders(self, write_dir: str) -> dict[int, str]:
        names = files.names_in(
            self.spark, f"{self.path}/data/{write_dir}", r"part=-?\d+"
        )
        return {
            int(name.removeprefix("part=")): f"{write_dir}/{name}" for name in names
        }


class LogTable(StoredTable):
    """An append-only table with one partition per run. Runs may arrive out of order."""

    def append(
        self, rows: DataFrame, mark: Watermark = None, *, once: bool = True
    ) -> None:
        """Append rows, if any. With ``once``, skip the write if ``mark`` is already committed."""
        if once and self.holds(mark):
            return
        with self.draft(rows, _watermark_to_int(mark)) as staged:
            if staged.row_count:
                staged.publish(mark, replacing=())

    def added_by(self, mark: Watermark) -> DataFrame:
        """Read the rows appended with exactly this watermark, or without one if it is ``None``."""
        return self.scan(self.state().folders([_watermark_to_int(mark)]))

    def _state_at(self, mark: Watermark) -> TableSnapshot:
        snapshot = self.state()
        runs = {
            run: names
            for run, names in snapshot.partitions.items()
            if run <= _watermark_to_int(mark)
        }
        return TableSnapshot(snapshot.version, max(runs, default=0), runs)


class KeyedTable(StoredTable):
    """A table with one row per key, range-partitioned on ``day`` with ``days`` days per partition.

    ``day`` is a SQL expression for the number of days since the Unix epoch. A write reads only the
    affected partitions and rewrites only those where existing rows change or compaction is due.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Iterable[str],
        day: str,
        days: int,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.partition = expr(f"floor({day} / {days:d}) AS part")
        self._day, self._days = expr(day), days

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read all stored rows in the partitions that ``rows`` map to."""
        snapshot = self.state()
        return self.scan(
            snapshot.folders(
                _get_distinct_partitions(rows, self.partition)
                if snapshot.partitions
                else ()
            )
        )

    def read_between(self, first_day: int, last_day: int) -> DataFrame:
        """Read the rows between two epoch days, inclusive."""
        snapshot = self.state()
        part_range = range(first_day // self._days, last_day // self._days + 1)
        df = self.scan(
            snapshot.folders(
                part_id for part_id in snapshot.partitions if part_id in part_range
            )
        )
        return df.filter(self._day.between(first_day, last_day))

    def upsert(
        self, rows: DataFrame, mark: Watermark = None, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by key and delete keys that are in ``removed`` but not in ``rows``.

        This is a no-op if the table has already reached the watermark. A new watermark is committed
        even if there are no rows.
        """
        if self.has_reached(mark):
            return
        snapshot = self.state()
        if not snapshot.partitions:
            self.replace(rows, mark, unless_empty=not mark)
            return
        with cached(rows.selectExpr(*self.columns)) as rows:
            keys_df = rows.select(*self.key, self.partition)
            if removed is not None:
                keys_df = keys_df.union(removed.select(*self.key, self.partition))
            affected_parts = _get_distinct_partitions(keys_df, col("part"))
            if not affected_parts and not mark:
                return
            parts_to_rewrite = {
                part_id
                for part_id in affected_parts
                if len(snapshot.folders([part_id])) >= _FOLDERS_PER_PARTITION
            }
            if dirs_to_check := snapshot.folders(affected_parts - parts_to_rewrite):
                parts_to_rewrite |= _get_distinct_partitions(
                    self.scan(dirs_to_check).join(keys_df, self.key, "semi"),
                    self.partition,
                )
            unchanged_df = self.scan(snapshot.folders(parts_to_rewrite)).join(
                keys_df, self.key, "anti"
            )
            with self.draft(rows.unionByName(unchanged_df), self.partition) as staged:
                staged.publish(mark, replacing=parts_to_rewrite)


class HistoryTable(StoredTable):
    """An SCD Type 2 table in which current row versions have a null ``valid_to``.

    Current versions are partitioned by the month of their ``timestamp``. Expired versions are
    written once, to the partition of the run that expired them, and are never read by a merge.
    """

    def open_versions(self) -> DataFrame:
        """Read the current row versions."""
        snapshot = self.state()
        min_run_partition = _watermark_to_int(datetime(2, 1, 1))
        return self.scan(
            snapshot.folders(
                part_id
                for part_id in snapshot.partitions
                if part_id < min_run_partition
            )
        )

    def advance(self, versions_df: DataFrame, run_ts: datetime) -> None:
        """Commit a run's current and newly expired versions, rewriting only months that changed."""
        if self.has_reached(run_ts):
            return
        month = expr(f"floor(timestamp / {DAYS_PER_MONTH * DAY_MS})")
        partition = when(isnull("valid_to"), month).otherwise(_watermark_to_int(run_ts))
        if not self.state().partitions:
            with self.draft(versions_df, partition) as staged:
                staged.publish(run_ts)
            return
        with cached(versions_df):
            is_changed = coalesce("valid_to", "valid_from") == utc_literal(run_ts)
            changed_months = _get_distinct_partitions(
                versions_df.filter(is_changed), month
            )
            with self.draft(
                versions_df.filter(month.isin(*changed_months)), partition
            ) as staged:
                staged.publish(run_ts, replacing=changed_months)
