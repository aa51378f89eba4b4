"""Tests for embedding clustering, checked against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import connected_components, least, with_conflicting_columns
from tickfold.llm.collisions import LshSearch
from tickfold.llm.embeddings import embedding_groups

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": "int64", "embedding": pa.list_(pa.float64()), "label": "int32"}
)


def create_embeddings_df(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(EMBEDDING_SCHEMA.names, row)) for row in rows], EMBEDDING_SCHEMA
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def test_lsh_meets_target_recall_at_threshold_with_few_false_positives():
    rng = np.random.default_rng(0)
    search = LshSearch(threshold=0.98, recall=0.98)
    planes, _ = np.linalg.qr(rng.standard_normal((1500, 64, 2)))
    left = planes[:, :, 0]
    right = planes @ [0.98, math.sqrt(1 - 0.98**2)]
    is_candidate = search.collisions(left, right) >= search.least_collisions
    assert is_candidate.sum() - is_candidate.trace() < 1e-3 * is_candidate.size
    for num_splits in (0, 4, 20):
        same_cell = (
            search.cells(left, num_splits) == search.cells(right, num_splits)
        ).any(axis=1)
        assert (same_cell & is_candidate.diagonal()).mean() > 0.97


@pytest.mark.parametrize("chunk_size", [40, 1024])
def test_neighbor_counts_and_components_match_brute_force_on_skewed_data(
    spark, chunk_size
):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((150, 16))
    cluster_ids = np.concatenate([np.zeros(200, int), rng.integers(1, 150, 400)])
    vectors = centroids[cluster_ids] + 0.12 * rng.standard_normal((600, 16))
    vectors[:30] = vectors[0]
    vectors[30:] *= rng.uniform(0.5, 2, (570, 1))
    labels = rng.integers(0, 2, 600)
    ids = rng.permutation(600).tolist()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = connected_components(600, lambda i, j: adjacency[i, j])
    expected = [
        (vec_id, num_matches - 1, least(ids[member] for member in component))
        for vec_id, num_matches, component in zip(
            ids, adjacency.sum(axis=1).tolist(), components
        )
    ]
    input_df = create_embeddings_df(
        spark, list(zip(ids, vectors.tolist(), labels.tolist()))
    )
    assert_rows_equal(
        embedding_groups(input_df, LshSearch(recall=1 - 1e-6), chunk_size), expected
    )


def test_invalid_vectors_are_unmatched_and_duplicates_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None), (32, [1.0, 0.0, 0.0], 1)]
    expected_unmatched = [(row[0], 0, row[0]) for row in rows]
    duplicates = [
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (None, [1.0, -0.0]),
        (3, [1e300, 1]),
    ]
    duplicates += [(4, [1e-300, 0])]
    rows += [(vec_id, vector, 1) for vec_id, vector in duplicates]
    expected_matched = [(vec_id, 4, 2) for vec_id, _ in duplicates]
    assert_rows_equal(
        embedding_groups(create_embeddings_df(spark, rows)),
        expected_unmatched + expected_matched,
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(embedding_groups(create_embeddings_df(spark, [])), [])
