"""Tests for stored tables, the landing zone and the shared scratch directory."""

import re
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support import (
    assert_same_rows,
    with_failing_task,
    read_latest_write,
    remove_superseded,
    response,
    make_responses_df,
    run,
    values,
)
from tickloom.sources import files, scratch, tables
from tickloom.sources.datasets import create_local_df
from tickloom.sources.landing import CHART, LandingZone
from tickloom.sources.tables import KeyedTable, LogTable, StoredTable

SCHEMA = "id BIGINT, text STRING"
SPARK_FAILURES = (PySparkException, Py4JJavaError)


@pytest.fixture
def rows(spark):
    return lambda *ids, text="x": create_local_df(
        spark, [(row_id, text) for row_id in ids], SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table, with odd=name"), SCHEMA)


@pytest.fixture
def log(spark, tmp_path):
    return LogTable(spark, str(tmp_path), SCHEMA)


def make_partitioned_table(spark, path):
    """Create a keyed table that uses `id` as its day column, with ten days per partition."""
    return KeyedTable(spark, str(path), SCHEMA, ["id"], day="id", days=10)


@pytest.fixture
def keyed(spark, tmp_path):
    return make_partitioned_table(spark, tmp_path / "a table, with odd=name")


def test_missing_table_reads_as_empty_with_schema(table):
    assert table.read().dtypes == [("id", "bigint"), ("text", "string")]
    assert table.read().isEmpty()


def test_replace_skips_empty_input_only_when_requested(table, rows):
    table.replace(rows(1, 2))
    table.replace(rows(), unless_empty=True)
    assert values(table.read(), "id") == [1, 2]
    table.replace(rows())
    assert table.read().isEmpty()


def test_replace_accepts_dataframe_read_from_same_table(table, rows):
    table.replace(rows(1, 2))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id = 2"))
    assert values(table.read(), "id") == [2]
    assert values(snapshot_df, "id") == [1, 2]


def test_append_is_idempotent_per_run_in_any_order(log, rows):
    for run_index in (2, 1, 2, 1):
        log.append(rows(run_index), run(run_index))
    log.append(rows(1))
    assert values(log.read(), "id") == [1, 1, 2]


def test_as_of_read_includes_backfilled_run(log, rows):
    for run_index in (0, 2, 1):
        log.append(rows(run_index), run(run_index))
    assert [values(log.read(run(n)), "id") for n in range(-1, 3)] == [
        [],
        [0],
        [0, 1],
        [0, 1, 2],
    ]


def test_replace_ignores_stale_run_and_keeps_history_readable(table, rows):
    for run_index in (1, 3, 2):
        table.replace(rows(run_index), run(run_index))
    assert [values(table.read(run(n)), "id") for n in range(4)] == [[], [1], [1], [3]]


@pytest.mark.parametrize("write", [LogTable.replace, LogTable.append])
def test_failed_write_is_rolled_back_and_can_be_retried(log, rows, write):
    log.append(rows(1), run(1))
    with pytest.raises(SPARK_FAILURES):
        write(log, with_failing_task(rows(2)), run(2))
    assert values(log.read(), "id") == [1]
    assert len(list(Path(log.path, "data").iterdir())) == 1
    write(log, rows(2), run(2))
    assert values(log.read(), "id").count(2) == 1


def test_read_ignores_uncommitted_files_from_crashed_writer(log, rows):
    log.append(rows(1))
    rows(9).write.parquet(f"{log.path}/data/write-0000000002-dead")
    # Simulate a truncated commit record.
    Path(f"{log.record_path(2)}.dead.unfinished").write_text('{"mark": 0, "parti')
    log.append(rows(2))
    assert values(log.read(), "id") == [1, 2]
    assert log.superseded_folders() == [f"{log.path}/data/write-0000000002-dead"]


def test_commit_record_cannot_be_overwritten(spark, table, rows):
    table.replace(rows(1))
    with pytest.raises(FileExistsError):
        files.create(spark, table.record_path(1), "{}")


def test_upsert_rewrites_only_partitions_with_updated_or_deleted_rows(keyed, rows):
    keyed.upsert(rows(-5, 1, 2, 11, 12, 21, 31, text="old"))
    keyed.upsert(rows(2, 13, 41, text="new"), removed=rows(2, 21, 32))
    assert values(read_latest_write(keyed), "id") == [1, 2, 13, 41]
    assert [Path(folder).name for folder in keyed.superseded_folders()] == [
        "part=0",
        "part=2",
    ]
    remove_superseded(keyed)
    assert values(keyed.read().filter("text = 'old'"), "id") == [-5, 1, 11, 12, 31]
    assert values(keyed.read().filter("text = 'new'"), "id") == [2, 13, 41]


def test_reads_are_plain_scans_with_partition_pruning(keyed, rows, capsys):
    keyed.upsert(rows(*range(-20, 200)))
    keyed.upsert(rows(5, 300))
    keyed.read().explain()
    assert not re.search("Window|Exchange|Join", capsys.readouterr().out)
    assert values(keyed.read_around(rows(-11, 195)), "id") == [
        *range(-20, -10),
        *range(190, 200),
    ]
    assert keyed.read_around(rows()).isEmpty()
    range_df = keyed.read_between(8, 11)
    assert (values(range_df, "id"), len(range_df.inputFiles())) == ([8, 9, 10, 11], 2)


def test_compaction_keeps_commit_record_size_bounded(keyed, rows, monkeypatch):
    monkeypatch.setattr(tables, "_FOLDERS_PER_PARTITION", 3)
    folder_counts = []
    for row_id in range(7):
        keyed.upsert(rows(row_id))
        folder_counts.append(len(keyed.state().folders([0])))
    assert folder_counts == [1, 2, 3, 1, 2, 3, 1]
    assert values(keyed.read(), "id") == list(range(7))


def test_version_lookup_in_long_commit_log_uses_few_probes_and_no_listing(
    spark, tmp_path, rows
):
    original_table = make_partitioned_table(spark, tmp_path)
    original_table.upsert(rows(1))
    for version in range(2, 5001):
        Path(original_table.record_path(version)).write_text(
            Path(original_table.record_path(1)).read_text()
        )

    reopened_table = make_partitioned_table(spark, tmp_path)
    with mock.patch.object(tables, "files", mock.Mock(wraps=files)) as files_spy:
        reopened_table.upsert(rows(1, 2))
        assert values(reopened_table.read(), "id") == [1, 2]
    assert reopened_table.version() == 5001
    assert files_spy.exists.call_count < 40 and files_spy.read_text.call_count == 2
    (listing_call,) = files_spy.names_in.call_args_list
    assert "/data/write-0000005001-" in listing_call.args[1]


def test_landing_zone_round_trips_responses_and_filters_by_run(spark, tmp_path):
    europe_dst_gap_ts = datetime(2025, 3, 30, 2, 30, 0, 123456)
    # Synthetic bodies containing characters that must be escaped in JSON Lines.
    responses_df = make_responses_df(
        spark,
        response(
            1, "münze|币", '{"a":\r\n"\\u00e9 \\" \u2028"}', run_ts=europe_dst_gap_ts
        ),
        response(2, "a", "", run_ts=europe_dst_gap_ts.replace(microsecond=0)),
        response(3, "a", None, status=None),
    )
    landing_zone = LandingZone(spark, str(tmp_path))
    assert landing_zone.read(CHART).isEmpty()
    landing_zone.land(CHART, responses_df)
    assert_same_rows(landing_zone.read(CHART), responses_df)
    assert values(landing_zone.read(CHART, europe_dst_gap_ts), "fetch_id") == [1]
    assert landing_zone.read(CHART, run(5)).isEmpty()


def test_read_fails_on_corrupt_landing_file(spark, tmp_path):
    folder = tmp_path / CHART / "run=20240101020000"
    folder.mkdir(parents=True)
    # Simulate a truncated JSON line.
    (folder / "part.json").write_text('{"fetch_id": 1, "coin')
    with pytest.raises(SPARK_FAILURES):
        LandingZone(spark, str(tmp_path)).read(CHART).collect()


def test_scratch_files_are_written_to_configured_checkpoint_dir(spark, rows):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in scratch.materialize(rows(1), "test").inputFiles()
    )
    with scratch.temporary_folder(spark, "test") as folder:
        rows(1).write.parquet(folder)
    assert folder.startswith(checkpoint_dir) and not Path(folder).exists()


def test_shared_root_does_not_fall_back_to_local_dir_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(cluster_session)
