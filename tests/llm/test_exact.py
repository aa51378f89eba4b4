"""Tests for fuse filters, snapshots and exact deduplication against a dict-based reference."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, least, edge_case_rows, generate_text
from tickfold.llm import exact, steps
from tickfold.llm.exact import (
    SnapshotStore,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from tickfold.llm.fuse_filter import FuseFilter


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 100, 5000, 11_500, 300_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.arange(size).repeat(2)
    serialized = FuseFilter.build(keys).to_bytes()
    restored = FuseFilter.from_bytes(serialized)
    assert restored.may_contain(keys).all()
    assert restored.may_contain(-np.arange(1, 100_000)).mean() < 0.005
    assert size < 100_000 or 8 * len(serialized) < 9.5 * size


def test_duplicate_groups_match_reference_across_batches_on_skewed_data(spark):
    rows = edge_case_rows() + [
        (n, generate_text(n % 50 if n % 3 else 0, 20)) for n in range(10, 160)
    ]
    rows += [
        (200, "case"),
        (201, "Case"),
        (202, "case "),
        (203, "case\t\n"),
        (204, "case\xa0"),
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = [
        (doc_id, least(ids), len(ids), hashlib.sha256(text.encode()).digest())
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    assert_rows_equal(
        exact_duplicate_groups(documents(spark, rows), batches=3), expected
    )


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(steps, "BROADCAST_BYTES", 0)
    store = SnapshotStore(
        spark, str(tmp_path), 1, lambda text: text.substr(1, 1).cast("binary")
    )
    first_df = store.add(
        "first", documents(spark, [(5, "aa"), (6, "ab"), (7, "aa"), (8, "ba")])
    )
    assert_rows_equal(first_df.drop("digest"), [(5, 5), (6, 6), (7, 5), (8, 8)])
    second_df = store.add("second", documents(spark, [(1, "ab"), (2, "ac"), (3, "bb")]))
    assert_rows_equal(second_df.drop("digest"), [(1, 6), (2, 2), (3, 3)])


def test_snapshots_are_immutable_and_survive_a_failed_batch(
    spark, tmp_path, monkeypatch
):
    def add_batch(name, *rows):
        return (
            SnapshotStore(spark, str(tmp_path))
            .add(name, documents(spark, rows))
            .drop("digest")
        )

    add_batch("first", (5, "old"))
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(exact, "_verdicts", lambda *_: 1 / 0)
        add_batch("second", (9, "new"))
    for _ in range(2):
        assert_rows_equal(add_batch("second", (1, "old"), (2, "new")), [(1, 5), (2, 2)])
    snapshots = SnapshotStore(spark, str(tmp_path)).snapshots
    assert [snapshot.name for snapshot in snapshots] == ["first", "second"]
    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}


def test_keeps_one_row_per_text_and_preserves_schema(spark):
    input_df = documents(spark, edge_case_rows())
    deduped_df = drop_exact_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id"), [(n,) for n in (1, 3, 4, 4, None, -6, 7, 2**62)]
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(exact_duplicate_groups(documents(spark, [])), [])
