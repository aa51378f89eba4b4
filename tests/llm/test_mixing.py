"""Tests that source mixing computes the hand-calculated targets and samples to meet them."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit

from tests.compare import assert_rows_equal, collect_dicts, collect_tuples
from tests.llm.corpus import documents, edge_case_rows, generate_text, tokenize
from tickfold.llm.mixing import (
    mix_documents,
    named_weights,
    plan_mixture,
    round_robin_weights,
)

ROUND_ROBIN_WEIGHTS = round_robin_weights([1, 2, 3])


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # The sorted sources B, a, b, É and null get weights 1, 2, 3, 1 and 2. Source a exceeds its
    # cap only after the excess from b is redistributed.
    counts = {"B": 400, "a": 75, "b": 20, "É": 305, None: 200}
    sources = Counter(counts).elements()
    rows = [(n, generate_text(n, 10), source) for n, source in enumerate(sources)]
    plan_df = plan_mixture(documents(spark, rows), ROUND_ROBIN_WEIGHTS)
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    assert_rows_equal(
        totals_df,
        [
            ("B", 4000, 1787.5, 1790, 0, 1),
            ("a", 750, 2250.0, 2250, 3, 3),
            ("b", 200, 600.0, 600, 3, 3),
            ("É", 3050, 1787.5, 1790, 0, 1),
            (None, 2000, 3575.0, 3580, 1, 2),
        ],
    )
    mixed_df = mix_documents(
        documents(spark, rows[::-1], partitions=5), ROUND_ROBIN_WEIGHTS
    )
    planned_copies = collect_tuples(
        plan_df.filter("copies > 0").select("doc_id", "copies")
    )
    assert_rows_equal(mixed_df.groupBy("doc_id").count(), planned_copies)


def test_samples_documents_in_proportion_to_quality(spark):
    input_df = documents(spark, [(n, "one word", "a") for n in range(30_000)])
    quality = get(array(lit(1), lit(4), lit(None)), (col("doc_id") % 3).cast("int"))
    plan_df = plan_mixture(
        input_df, named_weights({"a": 1}), share=0.05, quality=quality
    )
    sample_counts = dict(
        collect_tuples(plan_df.groupBy(col("doc_id") % 3).sum("copies"))
    )
    assert sum(sample_counts.values()) == 1500 and sample_counts[2] == 0
    assert sample_counts[1] / sample_counts[0] == pytest.approx(3.8, abs=0.5)


def test_samples_duplicate_rows_individually_and_excludes_unweighted_sources(spark):
    input_df = documents(spark, [(1, "a b", None)] * 100 + [(2, "c d", "other")] * 20)
    plan_df = plan_mixture(input_df, named_weights({None: 1}))
    assert_rows_equal(
        plan_df.groupBy("doc_id", "copies").count(),
        [(1, 1, 80), (1, 2, 20), (2, 0, 20)],
    )


def test_plan_covers_all_edge_case_rows_within_epoch_cap(spark):
    rows = edge_case_rows() + [(8, None, "without words")]
    input_df = documents(spark, rows)
    plan_df = plan_mixture(input_df, ROUND_ROBIN_WEIGHTS)
    assert_rows_equal(
        plan_df.select("doc_id", "size"),
        [(row[0], len(tokenize(row[1]))) for row in rows],
    )
    plan_rows = collect_dicts(plan_df)
    targets = {row["source"]: row["target"] for row in plan_rows}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in plan_rows))
    assert all(
        row["taken"] == row["size"] * (1 if row["source"] == "c" else 3)
        for row in plan_rows
    )
    assert mix_documents(input_df, ROUND_ROBIN_WEIGHTS).dtypes == input_df.dtypes


def test_empty_input_returns_empty_plan_without_python_udfs(spark, capsys):
    plan_df = plan_mixture(documents(spark, []), ROUND_ROBIN_WEIGHTS)
    plan_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert_rows_equal(plan_df, [])
