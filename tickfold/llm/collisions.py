"""Find similar unit vectors by LSH collision counting on sorted one-dimensional projections.

Under a Gaussian random projection, two vectors differ by a standard normal variate times their
distance. A vector *collides* with a query on each projection where it falls within the window
centered on the query. Pairs at the threshold collide on about two thirds of the projections and
unrelated pairs on few, so cosine similarity is computed only for pairs with enough collisions
(based on Huang et al., 2015).
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from tickfold.llm.arrays import ranges

_COLLISION_PROBABILITY = math.erf(1 / math.sqrt(2))
"""The probability that a normal variate is within one standard deviation of its mean."""
_ROUNDING_TOLERANCE = 1e-7
_COMPONENTS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class LshSearch:
    """An LSH search that finds a pair at the cosine ``threshold`` with probability >= ``recall``.

    Recall is higher for more similar pairs. The false negative budget is split evenly between
    collision counting and partitioning the vectors across tasks.
    """

    threshold: float = 0.98
    recall: float = 0.999
    projections: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.projections > 0
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, with some projections"
            )

    @property
    def window(self) -> float:
        """The half-width of the collision window: the distance of a pair at the threshold."""
        return math.sqrt(2 - 2 * self.threshold) + _ROUNDING_TOLERANCE

    @property
    def least_collisions(self) -> int:
        """The minimum collisions required, set as high as the false negative budget allows."""
        n, p = self.projections, _COLLISION_PROBABILITY
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= (1 - self.recall) / 2 for probability in binomial_cdf)

    def layouts(self, cuts: int) -> int:
        """Return how many hash tables of ``cuts`` hyperplanes each the recall target requires."""
        split_probability = 1 - (1 - math.acos(self.threshold) / math.pi) ** cuts
        return (
            math.ceil(math.log((1 - self.recall) / 2, split_probability))
            if split_probability
            else 1
        )

    def cells(self, vectors: np.ndarray, cuts: int) -> np.ndarray:
        """Return each vector's bucket ID per hash table, built from its projections' sign bits."""
        num_layouts = self.layouts(cuts)
        sign_bits = self._project(vectors, num_layouts * cuts, stream=1) > 0
        return sign_bits.reshape(len(vectors), num_layouts, cuts) @ (
            1 << np.arange(cuts)
        )

    def collisions(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Count the projections on which each query collides with each vector."""
        counts = np.zeros(len(queries) * len(vectors), np.uint16)
        row_offsets = np.arange(len(queries)) * len(vectors)
        projections = (
            self._project(matrix, self.projections, stream=0).T
            for matrix in (queries, vectors)
        )
        for query_positions, vector_positions in zip(*projections):
            order = np.argsort(vector_positions)
            bounds = query_positions - self.window, query_positions + self.window
            starts, ends = np.searchsorted(vector_positions[order], bounds)
            counts[
                row_offsets.repeat(ends - starts) + order[ranges(starts, ends - starts)]
            ] += 1
        return counts.reshape(len(queries), len(vectors))

    def verify(
        self, vectors: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the row pairs whose cosine similarity is at least the threshold."""
        dot_products = np.empty(len(left_idx))
        batch_size = max(1, _COMPONENTS_PER_BATCH // vectors.shape[1])
        for start in range(0, len(left_idx), batch_size):
            batch = slice(start, start + batch_size)
            dot_products[batch] = np.einsum(
                "ij,ij->i", vectors[left_idx[batch]], vectors[right_idx[batch]]
            )
        norms = np.linalg.norm(vectors, axis=1)
        return dot_products / (norms[left_idx] * norms[right_idx]) >= self.threshold

    def _project(
        self, vectors: np.ndarray, num_projections: int, stream: int
    ) -> np.ndarray:
        rng = np.random.default_rng([self.seed, stream])
        directions = rng.standard_normal((vectors.shape[1], num_projections))
        return vectors @ directions / np.linalg.norm(vectors, axis=1, keepdims=True)
