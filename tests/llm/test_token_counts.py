"""Test incrementally maintained token totals against a full recount of the corpus."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    row_multiset,
    edge_case_rows,
    random_text,
)
from tickloom.errors import DataQualityError, RunOutOfOrderError
from tickloom.llm.token_counts import (
    TokenRollup,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from tickloom.llm.tokenizing import tokenizer_path
from tickloom.sources.datasets import create_local_df
from tickloom.sources.tables import StagedWrite

WORDS = tokenizer_path("word_bpe_49k.json")
BYTES = tokenizer_path("byte_bpe_50k.json")
COUNT_COLUMNS = ("source", "lang", "n_docs", "n_bytes", "n_tokens")
ROWS = [(doc_id, random_text(doc_id, 20), "web", "en") for doc_id in range(5)]


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path / "totals"))


def counts(spark, rows, path=WORDS):
    docs = create_local_df(
        spark, rows, "doc_id BIGINT, text STRING, source STRING, lang STRING"
    )
    return count_tokens(
        docs.coalesce(2).withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit(0))), path
    )


def expected_token_counts(rows, path=WORDS):
    tokenizer = Tokenizer.from_file(path)
    totals = defaultdict(lambda: np.zeros(3, int))
    for _, text, *group_key in rows:
        text = text or ""
        totals[tuple(group_key)] += (
            1,
            len(text.encode()),
            len(tokenizer.encode(text).ids),
        )
    return row_multiset(
        (*group_key, *metrics.tolist()) for group_key, metrics in totals.items()
    )


def test_totals_match_full_recount_after_each_batch(spark, rollup):
    rng = random.Random(0)

    def add_random_metadata(doc_id, text):
        source = rng.choice(["web", "web", "books", None])
        return doc_id, text, source, rng.choice(["en", None])

    corpus = [add_random_metadata(*row) for row in edge_case_rows()]
    rollup.commit(1, build_insert_deltas(counts(spark, corpus)))
    initial_totals = expected_token_counts(corpus)
    for batch_id in (2, 3):
        rng.shuffle(corpus)
        deleted, before, unchanged = corpus[:3], corpus[3:6], corpus[6:]
        after = [
            add_random_metadata(row[0], random_text(batch_id, rng.randrange(40)))
            for row in before
        ]
        inserted = [
            add_random_metadata(100 * batch_id + i, random_text(i, 30))
            for i in range(4)
        ]
        deltas = build_update_deltas(counts(spark, before), counts(spark, after))
        deltas = deltas.union(build_insert_deltas(counts(spark, inserted))).union(
            build_delete_deltas(counts(spark, deleted))
        )
        corpus = unchanged + after + inserted
        assert rollup.commit(batch_id, deltas)
        assert not rollup.commit(batch_id, deltas) and not rollup.commit(1, deltas)
        assert row_multiset(rollup.totals(), *COUNT_COLUMNS) == expected_token_counts(
            corpus
        )
    assert row_multiset(rollup.totals(after_batch=1), *COUNT_COLUMNS) == initial_totals


def test_changing_tokenizer_replaces_old_totals(spark, rollup):
    rollup.commit(1, build_insert_deltas(counts(spark, ROWS)))
    rollup.commit(
        2, build_update_deltas(counts(spark, ROWS), counts(spark, ROWS, BYTES))
    )
    assert row_multiset(rollup.totals(), *COUNT_COLUMNS) == expected_token_counts(
        ROWS, BYTES
    )
    assert rollup.totals().first().tokenizer_version.startswith("byte_bpe_50k@")


def test_batch_can_be_retried_after_crash_before_commit(spark, rollup, monkeypatch):
    def fail_publish(*_):
        raise OSError

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StagedWrite, "publish", fail_publish)
        rollup.commit(1, build_insert_deltas(counts(spark, ROWS)))
    assert rollup.totals().count() == 0
    assert rollup.commit(1, build_insert_deltas(counts(spark, ROWS)))
    assert row_multiset(rollup.totals(), *COUNT_COLUMNS) == expected_token_counts(ROWS)


def test_empty_batch_is_committed_and_invalid_batches_are_rejected(spark, rollup):
    assert rollup.commit(1, build_insert_deltas(counts(spark, [])))
    with pytest.raises(RunOutOfOrderError):
        rollup.commit(3, build_insert_deltas(counts(spark, ROWS)))
    with pytest.raises(DataQualityError):
        rollup.commit(2, build_delete_deltas(counts(spark, ROWS)))
    assert (rollup.last_batch(), rollup.totals().count()) == (1, 0)
