"""Nearest-neighbor scan of a query block against a candidate segment, with early pruning.

After a random rotation, the first d of D dimensions account for about d / D of a squared distance.
A candidate whose partial distance indicates that it lies outside the query's current radius is
pruned without reading its remaining dimensions (ADSampling; Gao and Long, 2023). The probability of
wrongly pruning a candidate within the radius decays as exp(-c * epsilon ** 2).
"""

from typing import NamedTuple

import numpy as np

# Limits on the pairs tested per batch, and on the array elements per exact-distance chunk.
_PAIR_BATCH_SIZE = 250_000
_NUMBERS_AT_ONCE = 100_000
# Below this fraction of active pairs, per-pair lookups are cheaper than a full matrix product.
_FEW_ALIVE = 0.1
# The relative rounding error of a rotated float32 vector is well below this tolerance.
_ROUNDING_TOLERANCE = 1e-5


class Vectors(NamedTuple):
    """Original vectors, one per row, and their rotated form split into column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: list[np.ndarray]

    def between(self, start: int, stop: int) -> "Vectors":
        """Return the rows from ``start`` (inclusive) to ``stop`` (exclusive)."""
        blocks = [block[start:stop] for block in self.blocks]
        return Vectors(self.ids[start:stop], self.originals[start:stop], blocks)


class Matches(NamedTuple):
    """Pairs of query row index and candidate id, with their exact distances."""

    query_rows: np.ndarray
    ids: np.ndarray
    distances: np.ndarray


def scan(
    queries: Vectors, candidates: Vectors, k: int, radii: np.ndarray, epsilon: float
) -> tuple[Matches, int]:
    """Return each query's ``k`` nearest candidates within its radius and the total dimensions read.

    Candidates are processed in growing batches, and a query's radius shrinks once it has ``k``
    matches. Exact distances for unpruned pairs are computed from the original vectors in float64.
    Candidates with the same id as the query are skipped.
    """
    max_batch_size = max(_PAIR_BATCH_SIZE // len(queries.ids), 1)
    margin = _ROUNDING_TOLERANCE * np.linalg.norm(
        np.hstack(queries.blocks).astype(np.float64), axis=1
    )
    top_k = Matches(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    radii, start, dims_read = radii.copy(), 0, 0
    while start < len(candidates.ids):
        stop = start + min(max(start, 4 * k), max_batch_size)
        batch = candidates.between(start, stop)
        squared_radii = (radii * (1 + _ROUNDING_TOLERANCE) + margin) ** 2
        with np.errstate(over="ignore", invalid="ignore"):
            rows, columns, batch_dims = _prune_candidates(
                queries, batch, squared_radii, epsilon
            )
        distances = _exact_distances(queries.originals, batch.originals, rows, columns)
        in_radius = distances <= radii[rows]
        new_matches = (
            rows[in_radius],
            batch.ids[columns[in_radius]],
            distances[in_radius],
        )
        top_k = _select_top_k(
            Matches(*map(np.concatenate, zip(top_k, new_matches))), k, radii
        )
        start, dims_read = stop, dims_read + batch_dims
    return top_k, dims_read


def _prune_candidates(
    queries: Vectors, batch: Vectors, squared_radii: np.ndarray, epsilon: float
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the query and candidate indices of unpruned pairs, and the total dimensions read.

    While many pairs are active, each block is evaluated for all pairs in one matrix product. The
    remaining blocks are evaluated only for the pairs that are still active.
    """
    cumulative_dims = np.cumsum([block.shape[1] for block in queries.blocks])
    ratios = np.minimum(
        cumulative_dims
        / cumulative_dims[-1]
        * (1 + epsilon / cumulative_dims**0.5) ** 2,
        1,
    )
    steps = zip(queries.blocks, batch.blocks, ratios)

    active = queries.ids[:, None] != batch.ids
    partial_sums = np.zeros(active.shape)
    dims_read = 0
    for query_block, candidate_block, ratio in steps:
        partial_sums += _squared_distances(query_block, candidate_block)
        dims_read += active.size * query_block.shape[1]
        active &= _passes_distance_test(partial_sums, ratio * squared_radii[:, None])
        if np.count_nonzero(active) < _FEW_ALIVE * active.size:
            break

    indices = np.flatnonzero(active)
    (rows, columns), partial_sums = np.divmod(
        indices, len(batch.ids)
    ), partial_sums.take(indices)
    for query_block, candidate_block, ratio in steps:
        differences = query_block.take(rows, axis=0) - candidate_block.take(
            columns, axis=0
        )
        partial_sums += np.einsum("ij,ij->i", differences, differences)
        dims_read += differences.size
        passed = np.flatnonzero(
            _passes_distance_test(partial_sums, ratio * squared_radii[rows])
        )
        rows = rows[passed]
        columns = columns[passed]
        partial_sums = partial_sums[passed]
    return rows, columns, dims_read


def _passes_distance_test(partial_sums: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """Test partial squared distances against ``bound``. Sums that overflow float32 always pass."""
    return (partial_sums <= bound) | ~np.isfinite(partial_sums)


def _squared_distances(vectors: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between rows, in float64 to limit cancellation error."""
    vectors = vectors.astype(np.float64)
    other = other.astype(np.float64)
    left = np.column_stack(
        [-2 * vectors, np.vecdot(vectors, vectors), np.ones(len(vectors))]
    )
    right = np.column_stack([other, np.ones(len(other)), np.vecdot(other, other)])
    return left @ right.T


def _exact_distances(
    queries: np.ndarray, candidates: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute exact pair distances in chunks, to bound memory even if nothing was pruned."""
    distances = np.empty(len(rows))
    chunk_size = max(_NUMBERS_AT_ONCE // queries.shape[1], 1)
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(rows), chunk_size)
    ):
        differences = (
            queries[rows[chunk]].astype(np.float64) - candidates[columns[chunk]]
        )
        distances[chunk] = np.sqrt((differences * differences).sum(axis=1))
    return distances


def _select_top_k(matches: Matches, k: int, radii: np.ndarray) -> Matches:
    """Return the top ``k`` matches per query, shrinking ``radii`` in place where ``k`` exist."""
    order = np.lexsort((matches.ids, matches.distances, matches.query_rows))
    rows = matches.query_rows[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    kth_indices = order[rank == k - 1]
    np.minimum.at(
        radii, matches.query_rows[kth_indices], matches.distances[kth_indices]
    )
    return Matches(*(column[order[rank < k]] for column in matches))
