"""Tests for SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.compare import assert_rows_equal, collect_tuples
from tests.llm.corpus import (
    connected_components,
    documents,
    least,
    edge_case_rows,
    generate_text,
    tokenize,
)
from tickfold.llm.golay import NearbyCodewords
from tickfold.llm.simhash import drop_near_duplicates, fingerprint_links, simhash_groups


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    words = tokenize(text)
    shingles = [words[start : start + 3] for start in range(len(words) - 2)] or [words]
    hashes = Counter(
        xxh64_intdigest(" ".join(shingle).encode(), 42)
        for shingle in shingles
        if shingle
    )
    votes = (
        sum(n for value, n in hashes.items() if value >> bit & 1) for bit in range(64)
    )
    return signed(
        sum(1 << bit for bit, count in enumerate(votes) if 2 * count > hashes.total())
    )


@pytest.mark.parametrize("radius, most", [(1, 6), (2, 22)])
def test_candidates_include_nearest_codeword_of_every_neighbour(radius, most):
    nearby = NearbyCodewords(radius)
    words = np.random.default_rng(0).integers(0, 2**23, 500)
    candidates = nearby.indices(words)
    assert candidates.shape == (500, most)
    for bits in combinations(range(23), radius):
        nearest_codewords = nearby.indices(words ^ sum(1 << bit for bit in bits))[:, :1]
        assert (candidates == nearest_codewords).any(axis=1).all()


@pytest.mark.parametrize(
    "max_distance, bucket_limit",
    [(1, 64), (2, 1), (2, 4), (2, 1000), (3, 4), (5, 1000)],
)
def test_links_match_brute_force_connected_components(
    spark, max_distance, bucket_limit
):
    rng = random.Random(max_distance)
    generated = set()
    for size in [2] * 150 + [30] * 3:
        cluster = [rng.getrandbits(64)]
        while len(cluster) < size:
            bits = rng.sample(
                range(64), rng.choice([1, max_distance, max_distance + 1])
            )
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in bits))
        generated.update(map(signed, cluster))
    fingerprints = sorted(generated)
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    ).coalesce(2)
    links = set(
        map(
            frozenset, collect_tuples(fingerprint_links(df, max_distance, bucket_limit))
        )
    )

    assert all(distance(*link) <= max_distance for link in links)
    expected = connected_components(
        len(fingerprints),
        lambda a, b: distance(fingerprints[a], fingerprints[b]) <= max_distance,
    )
    assert (
        connected_components(
            len(fingerprints), lambda a, b: {fingerprints[a], fingerprints[b]} in links
        )
        == expected
    )


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    rows = edge_case_rows() + [
        (100 + n, f"{generate_text(n % 4, 900)} {generate_text(n, n // 8)}")
        for n in range(60)
    ]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    groups = connected_components(
        len(rows), lambda a, b: distance(fingerprints[a], fingerprints[b]) <= 2
    )
    assert any(len({fingerprints[member] for member in group}) > 3 for group in groups)
    expected = [
        (row[0], fingerprint, least(rows[member][0] for member in group))
        for row, fingerprint, group in zip(rows, fingerprints, groups)
    ]
    assert_rows_equal(simhash_groups(documents(spark, rows)), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    input_df = documents(spark, edge_case_rows())
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(n,) for n in (1, 4, 4, None, -6, 7, 2**62)]
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(simhash_groups(documents(spark, [])), [])


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        fingerprint_links(spark.range(1).toDF("fingerprint"), 6)
