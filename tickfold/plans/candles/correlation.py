"""Find each product's top peers by return correlation.

Correlations are computed exactly for all pairs without materializing a row per pair. Products are
hash-partitioned into blocks, and each pair of blocks forms a tile. A task streams through a tile
one day at a time, computes moments by matrix multiplication, and emits only each product's top
peers in that tile. Memory usage depends on block size, not on history length or product count.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
)

from tickfold.functions.hashes import hash_bucket
from tickfold.operators.ranking import top_per_key
from tickfold.operators.shipping import pickle_module_by_value
from tickfold.plans.candles.series import NEGLIGIBLE_SPREAD, daily_return_arrays
from tickfold.scratch import materialize
from tickfold.sources.dataset import read_table

pickle_module_by_value(__name__)

PRODUCTS_PER_BLOCK = 750
# A sum of squared deviations below this fraction of the sum of squares has lost too much precision.
_CANCELLATION_TOLERANCE = 1e-5
_CANDIDATE_SCHEMA = "product_id string, peer_id string, shared_returns bigint, correlation double, score double"


class _Moments(NamedTuple):
    """Count, means and central co-moments of the overlapping returns for each pair in a tile."""

    n: np.ndarray
    mean_x: np.ndarray
    mean_y: np.ndarray
    xx: np.ndarray
    yy: np.ndarray
    xy: np.ndarray


def _merge_moments(a: _Moments, b: _Moments) -> _Moments:
    """Merge the moments of two periods (Chan, Golub and LeVeque, 1979)."""
    n = a.n + b.n
    b_fraction = b.n / np.maximum(n, 1)
    dx = b.mean_x - a.mean_x
    dy = b.mean_y - a.mean_y
    weight = a.n * b_fraction
    return _Moments(
        n,
        a.mean_x + dx * b_fraction,
        a.mean_y + dy * b_fraction,
        a.xx + b.xx + dx * dx * weight,
        a.yy + b.yy + dy * dy * weight,
        a.xy + b.xy + dx * dy * weight,
    )


def _build_return_matrices(
    rows: Sequence, timestamps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a block's slot-by-timestamp matrix of returns and a mask of non-missing values."""
    slots = np.repeat([row.slot for row in rows], [len(row.starts) for row in rows])
    col_indices = pd.Index(timestamps).get_indexer(
        np.concatenate([row.starts for row in rows])
    )
    matched = col_indices >= 0
    values, mask = np.zeros((2, rows[0].block_size, len(timestamps)))
    values[slots[matched], col_indices[matched]] = np.concatenate(
        [row.returns for row in rows]
    )[matched]
    mask[slots[matched], col_indices[matched]] = 1
    return values, mask


def _compute_daily_moments(left: Sequence, right: Sequence) -> _Moments:
    timestamps = np.intersect1d(
        *(
            pd.unique(np.concatenate([row.starts for row in rows]))
            for rows in (left, right)
        )
    )
    (x, mask_x), (y, mask_y) = _build_return_matrices(
        left, timestamps
    ), _build_return_matrices(right, timestamps)
    n = mask_x @ mask_y.T
    sum_x = x @ mask_y.T
    sum_y = mask_x @ y.T
    sum_sq_x = (x * x) @ mask_y.T
    sum_sq_y = mask_x @ (y * y).T
    mean_x = sum_x / np.maximum(n, 1)
    mean_y = sum_y / np.maximum(n, 1)
    xx = sum_sq_x - sum_x * mean_x
    yy = sum_sq_y - sum_y * mean_y
    xy = x @ y.T - sum_x * mean_y

    is_imprecise = (n > 1) & (
        (xx < _CANCELLATION_TOLERANCE * sum_sq_x)
        | (yy < _CANCELLATION_TOLERANCE * sum_sq_y)
    )
    for i, j in np.argwhere(is_imprecise):
        shared_mask = mask_x[i] * mask_y[j]
        dx = (x[i] - mean_x[i, j]) * shared_mask
        dy = (y[j] - mean_y[i, j]) * shared_mask
        xx[i, j], yy[i, j], xy[i, j] = dx @ dx, dy @ dy, dx @ dy
    return _Moments(n, mean_x, mean_y, xx, yy, xy)


def _top_k_peers(
    correlation: np.ndarray,
    shared_counts: np.ndarray,
    product_ids: dict,
    peer_ids: dict,
    k: int,
) -> pd.DataFrame:
    """Select the top ``k`` peers per row. Slots are in ID order, so stable sorting breaks ties."""
    score = np.sign(correlation) * np.floor(np.abs(correlation) * 1e6 + 0.5)
    top_indices = np.argsort(-score, axis=1, kind="stable")[:, :k]
    row_indices, ranks = np.nonzero(
        ~np.isnan(np.take_along_axis(score, top_indices, axis=1))
    )
    pair_indices = row_indices, top_indices[row_indices, ranks]
    return pd.DataFrame(
        {
            "product_id": pd.Series(
                [product_ids[slot] for slot in pair_indices[0]], dtype=object
            ),
            "peer_id": pd.Series(
                [peer_ids[slot] for slot in pair_indices[1]], dtype=object
            ),
            "shared_returns": shared_counts[pair_indices].astype("int64"),
            "correlation": correlation[pair_indices],
            "score": score[pair_indices],
        }
    )


def _tile_candidates(
    tile: tuple[int, int], rows: Iterator, k: int, min_shared: int
) -> Iterator[pd.DataFrame]:
    ids_by_block = {block: {} for block in tile}
    moments = None
    for _, day_rows in groupby(rows, lambda row: row.trade_day):
        rows_by_block = {block: [] for block in tile}
        for row in day_rows:
            rows_by_block[row.block].append(row)
            ids_by_block[row.block][row.slot] = row.product_id
        if all(rows_by_block.values()):
            daily_moments = _compute_daily_moments(
                rows_by_block[tile[0]], rows_by_block[tile[1]]
            )
            moments = (
                daily_moments
                if moments is None
                else _merge_moments(moments, daily_moments)
            )
    if moments is None:
        return

    is_valid_pair = (moments.n >= min_shared) & (
        np.minimum(moments.xx, moments.yy) > moments.n * NEGLIGIBLE_SPREAD**2
    )
    if tile[0] == tile[1]:
        np.fill_diagonal(is_valid_pair, False)
    denominator = np.sqrt(np.where(is_valid_pair, moments.xx * moments.yy, np.nan))
    correlation = np.clip(moments.xy / denominator, -1, 1)
    yield _top_k_peers(
        correlation, moments.n, ids_by_block[tile[0]], ids_by_block[tile[1]], k
    )
    if tile[0] != tile[1]:
        yield _top_k_peers(
            correlation.T, moments.n.T, ids_by_block[tile[1]], ids_by_block[tile[0]], k
        )


def _generate_candidates(
    batches: Iterator[pd.DataFrame], k: int, min_shared: int
) -> Iterator[pd.DataFrame]:
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    for tile, tile_rows in groupby(rows, lambda row: (row.low_block, row.high_block)):
        yield from _tile_candidates(tile, tile_rows, k, min_shared)


def find_most_correlated_peers(
    candle_history: DataFrame,
    k: int = 5,
    min_shared: int = 5,
    block_products: int = PRODUCTS_PER_BLOCK,
) -> DataFrame:
    """Return each product's top ``k`` peers by Pearson correlation of overlapping minute returns.

    A pair needs at least ``min_shared`` overlapping minutes, and neither series may be constant
    over them. Correlations equal to six decimal places are ranked by peer ID.
    """
    returns_by_day = materialize(daily_return_arrays(candle_history))
    products = returns_by_day.select("product_id").distinct()
    blocks_for_parallelism = math.isqrt(
        2 * candle_history.sparkSession.sparkContext.defaultParallelism
    )
    num_blocks = max(
        blocks_for_parallelism, math.ceil(products.count() / block_products)
    )
    block_window = Window.partitionBy("block")
    block_assignments = products.withColumn(
        "block", hash_bucket("product_id", num_blocks)
    ).withColumns(
        {
            "slot": row_number().over(block_window.orderBy("product_id")) - 1,
            "block_size": count("*").over(block_window),
        }
    )
    tiles = (
        returns_by_day.join(block_assignments, "product_id")
        .withColumn("partner", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
    )
    high_block = col("high_block")
    tile_id = (high_block * (high_block + 1) / 2 + col("low_block")).cast("int")
    candidates = (
        tiles.repartitionById(num_blocks * (num_blocks + 1) // 2, tile_id)
        .sortWithinPartitions("low_block", "high_block", "trade_day")
        .mapInPandas(
            partial(_generate_candidates, k=k, min_shared=min_shared), _CANDIDATE_SCHEMA
        )
    )
    return top_per_key(
        candidates, ["product_id"], [desc("score"), asc("peer_id")], k
    ).select("product_id", "peer_id", "place", "shared_returns", "correlation")


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's top five peers by correlation of one-minute returns."""
    return find_most_correlated_peers(read_table(spark, data_dir, "candle_history"))
