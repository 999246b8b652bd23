"""Tests for the CLI that runs a corpus operator by name."""

import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import row_multiset
from tickloom.llm import queries
from tickloom.llm.__main__ import main


def test_prints_or_writes_report_without_overwriting(spark, data_dir, tmp_path, capsys):
    argv = ["shard_placement", "--data", data_dir]
    output_path = str(tmp_path / "placed")
    main(argv)
    assert "shard-00" in capsys.readouterr().out

    main([*argv, "--output", output_path])
    with pytest.raises(AnalysisException, match="already exists"):
        main([*argv, "--output", output_path])
    assert row_multiset(spark.read.parquet(output_path)) == row_multiset(
        queries.shard_placement(spark, data_dir)
    )
