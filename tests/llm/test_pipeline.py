"""End-to-end pipeline tests on a synthetic corpus that exercises every filtering stage."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import isnull, length, lit, raise_error
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    row_multiset,
    make_documents_df,
    edge_case_rows,
    random_text,
    with_edge_case_columns,
)
from tickloom.llm.queries import TOKENIZER_FILE, read_corpus_table
from tickloom.llm.tokenizing import tokenizer_path
from tickloom.sources.datasets import create_local_df
from tickloom.sources.scratch import materialize

ITEM = random_text(1000, 30)
PASSAGE = random_text(1001, 100)
CLEAN_ROWS = [(doc_id, random_text(doc_id, 80)) for doc_id in range(60)]
# "grubb" is a placeholder for a toxic word.
TOXIC_ROWS = [
    (doc_id, f"{random_text(doc_id, 60)} grubb grubb grubb")
    for doc_id in range(100, 130)
]
NEAR_DUPLICATE_ROWS = [
    (200, random_text(200, 900)),
    (201, random_text(200, 900).upper()),
    (202, f"{random_text(200, 900)} end"),
]
SHARED_PASSAGE_ROWS = [
    (300, f"{random_text(300, 50)}<{PASSAGE}>"),
    (301, f"({PASSAGE}){random_text(301, 50)}"),
]
# Both are well below 400 bytes, and only the first exceeds the 50-word threshold.
SHORT_PASSAGE = random_text(1002, 51)
SAYING = random_text(1003, 50)
SHARED_PASSAGE_ROWS += [
    (doc_id, f"{random_text(doc_id, 200)} {SHORT_PASSAGE}") for doc_id in (302, 303)
]
SHARED_PASSAGE_ROWS += [
    (doc_id, f"{random_text(doc_id, 200)} {SAYING}") for doc_id in (304, 305)
]
CONTAMINATED_ROWS = [(400, f"{random_text(400, 50)} {ITEM}")]


def write_data_dir(spark, input_dir, rows):
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    labels = [
        (doc_id, 1, int(doc_id >= 100))
        for doc_id, _ in CLEAN_ROWS[:40] + TOXIC_ROWS[:20]
    ]
    tables = {
        "documents": with_edge_case_columns(docs).withColumn(
            "lang", lit(None).cast("string")
        ),
        "labels": create_local_df(
            spark, labels, "doc_id BIGINT, quality INT, toxic INT"
        ),
        "benchmark": create_local_df(spark, [(1, ITEM)], "item_id BIGINT, text STRING"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rows = (
        CLEAN_ROWS
        + TOXIC_ROWS
        + NEAR_DUPLICATE_ROWS
        + SHARED_PASSAGE_ROWS
        + CONTAMINATED_ROWS
        + edge_case_rows()
    )
    input_dir = write_data_dir(spark, tmp_path, rows)
    blank_or_duplicate_rows = [
        (9002, ""),
        (9003, " \t\r\n\v\f"),
        (None, None),
        (9006, random_text(9006, 120)),
    ]
    # The brackets attach to the passage's first and last words, so those two words do not match.
    duplicate_pattern = re.compile(f"{' '.join(PASSAGE.split()[1:-1])}|{SHORT_PASSAGE}")
    deduplicated_rows = [
        (doc_id, duplicate_pattern.sub("", text))
        for doc_id, text in SHARED_PASSAGE_ROWS
    ]
    changes = [
        (TOXIC_ROWS, []),
        (NEAR_DUPLICATE_ROWS[1:] + blank_or_duplicate_rows, []),
        (SHARED_PASSAGE_ROWS, deduplicated_rows),
    ]

    docs, expected = read_corpus_table(spark, input_dir, "documents"), row_multiset(
        rows
    )
    for (_, stage), (removed, added) in zip(
        corpus_pipeline.STAGES, [*changes, (CONTAMINATED_ROWS, [])]
    ):
        stage_df = materialize(stage(spark, docs, input_dir), "stage")
        expected = expected - row_multiset(removed) + row_multiset(added)
        assert stage_df.dtypes == docs.dtypes
        assert row_multiset(stage_df, "doc_id", "text") == expected
        docs = stage_df
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()

    pieces = (
        corpus_pipeline.run(spark, input_dir).sort("sequence_id", "offset").collect()
    )
    token_stream = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4")
    first_pieces = [piece for piece in pieces if piece.start == 0]
    doc_token_ids = np.split(
        token_stream, np.cumsum([piece.doc_tokens for piece in first_pieces])
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    assert row_multiset(
        (piece.doc_id, *ids.tolist()) for piece, ids in zip(first_pieces, doc_token_ids)
    ) == row_multiset(
        (doc_id, *tokenizer.encode(text or "").ids, 1) for doc_id, text in expected
    )


def test_failed_build_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    def failing_stage(_spark, docs, _input_dir):
        return docs.filter(isnull(raise_error("the disk is full")))

    def patch_stages(first_stage, second_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("clean", first_stage), ("packed", second_stage)],
        )

    input_dir = write_data_dir(spark, tmp_path, CLEAN_ROWS + CONTAMINATED_ROWS)
    output_dir = str(tmp_path / "output")
    patch_stages(corpus_pipeline.drop_contaminated, failing_stage)
    with pytest.raises(Exception, match="the disk is full"):
        corpus_pipeline.build(spark, input_dir, output_dir)
    patch_stages(failing_stage, corpus_pipeline.pack)
    corpus_pipeline.main(["--data", input_dir, "--output", output_dir])

    manifests = corpus_pipeline.build(spark, input_dir, output_dir)
    pieces = spark.read.parquet(f"{output_dir}/{manifests['packed']['folder']}")
    assert row_multiset(pieces.filter("start = 0"), "doc_id") == row_multiset(
        row[:1] for row in CLEAN_ROWS
    )
    assert [manifest["rows"] for manifest in manifests.values()] == [
        len(CLEAN_ROWS),
        pieces.count(),
    ]
    assert manifests["packed"]["folder"] in capsys.readouterr().out
    with pytest.raises(ValueError, match="holds the results of"):
        corpus_pipeline.build(
            spark, write_data_dir(spark, tmp_path / "other", []), output_dir
        )


@pytest.mark.parametrize(("rows", "n_pieces"), [([], 0), ([(None, None)] * 3, 1)])
def test_handles_empty_or_all_null_corpus(spark, tmp_path, rows, n_pieces):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, rows)).count()
        == n_pieces
    )
