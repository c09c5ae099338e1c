"""One EM step of factor analysis with missing data (Rubin and Thayer, 1982), per station block.

Each anomaly is modelled as station loadings times daily scores, plus station-specific noise. Daily
scores are estimated from sums over all reporting stations, and a station's loadings from the scores
of the days it reported. Blocks therefore only need to share those daily sums.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skyledger.models.normals import WAVE_PRIOR

NUM_PATTERNS = 6

# Daily sums layout: station count, squared error, projection onto each pattern, precision matrix.
NUM_DAILY_SUMS = 2 + NUM_PATTERNS + NUM_PATTERNS**2

# Prior: loadings of a smooth field with this correlation length and standard deviation, and noise
# with this variance, in km and tenths of a degree. The prior's weight is given in days of data.
_CORRELATION_LENGTH_KM = 800.0
_FIELD_STDDEV = 26.0
_NOISE_VARIANCE = 100.0
_PRIOR_DAYS = 10.0


class _Block(NamedTuple):
    """Model inputs for a block of stations.

    ``values`` is the day-by-station anomaly matrix, with 0 wherever the ``seen`` mask is unset.
    ``waves`` holds the seasonal harmonics and ``believed`` the prior loadings.
    """

    days: np.ndarray
    values: np.ndarray
    seen: np.ndarray
    waves: np.ndarray
    believed: np.ndarray


def daily_sums(key: tuple, stations: pa.Table, sums: pa.Table) -> pa.Table:
    """Refit the stations to their region's ``sums`` and return updated partial sums per day."""
    block = _build_block(stations)
    loadings, corrections, noise_variance, scores = _refit(block, sums)
    anomalies = block.seen * (block.values - block.waves @ corrections.T)
    squared_error = ((anomalies - block.seen * (scores @ loadings.T)) ** 2).sum(axis=1)
    weighted_loadings = loadings / noise_variance[:, None]
    precision = block.seen @ _outer(weighted_loadings, loadings).reshape(
        len(noise_variance), -1
    )
    partial_sums = np.column_stack(
        [
            block.seen.sum(axis=1),
            squared_error,
            anomalies @ weighted_loadings,
            precision,
        ]
    )
    regions = pa.repeat(key[0], len(partial_sums))
    return pa.table({"region": regions, "day": block.days, "sums": list(partial_sums)})


def station_fits(stations: pa.Table, sums: pa.Table) -> pa.Table:
    """Return each station's ``loadings`` and the ``correction`` to its seasonal coefficients."""
    loadings, corrections, _, _ = _refit(_build_block(stations), sums)
    fits = {"loadings": list(loadings), "correction": list(corrections)}
    return pa.table(
        {name: stations[name] for name in ("region", "usaf", "wban")} | fits
    )


def daily_scores(sums: pa.Array) -> pa.Array:
    """Return the posterior mean factor scores for each day."""
    return pa.array(list(_estimate_scores(sums)[0]), pa.list_(pa.float64()))


def principal_axes(moments: pa.Array) -> pa.Array:
    """Compute the rotation that orthogonalises patterns, from sums of loadings and their products.

    Its rows are the patterns, in descending order of variance, signed to have non-negative sums of
    loadings.
    """
    stats = moments.flatten().to_numpy().reshape(-1, NUM_PATTERNS + 1, NUM_PATTERNS)
    axes = np.linalg.eigh(stats[:, 1:]).eigenvectors.transpose(0, 2, 1)[:, ::-1]
    signs = np.where(axes @ stats[:, 0, :, None] < 0, -1, 1)
    return pa.array((axes * signs).tolist(), pa.list_(pa.list_(pa.float64())))


def _build_block(stations: pa.Table) -> _Block:
    records = stations["record"].combine_chunks()
    day, angle, anomaly = (field.to_numpy() for field in records.flatten().flatten())
    days, first_indices, row_indices = np.unique(
        day, return_index=True, return_inverse=True
    )
    values, observed = np.zeros((2, len(days), len(stations)))
    indices = row_indices, records.value_parent_indices().to_numpy()
    values[indices], observed[indices] = anomaly, 1
    harmonics = np.column_stack(
        [np.ones(len(days)), np.sin(angle[first_indices]), np.cos(angle[first_indices])]
    )
    # Leading terms of the Taylor feature expansion of a Gaussian correlation kernel.
    e, n = (
        stations[axis].to_numpy() / _CORRELATION_LENGTH_KM for axis in ("east", "north")
    )
    terms = np.column_stack(
        [np.ones_like(e), e, n, e * n, e * e / 2**0.5, n * n / 2**0.5]
    )
    prior_loadings = (
        _FIELD_STDDEV * terms / np.linalg.norm(terms, axis=1, keepdims=True)
    )
    return _Block(days, values, observed, harmonics, prior_loadings)


def _estimate_scores(sums: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior mean and covariance of each day's scores."""
    stats = sums.flatten().to_numpy().reshape(-1, NUM_DAILY_SUMS)
    projections, precision = np.hsplit(stats[:, 2:], [NUM_PATTERNS])
    covariance = np.linalg.inv(
        np.eye(NUM_PATTERNS) + precision.reshape(-1, NUM_PATTERNS, NUM_PATTERNS)
    )
    return np.einsum("dij,dj->di", covariance, projections), covariance


def _refit(block: _Block, sums: pa.Table) -> tuple[np.ndarray, ...]:
    """Return each station's loadings, seasonal corrections and noise variance, and the scores used.

    Seasonal corrections are fitted jointly with the loadings. Fitting them first would bias them
    towards the weather on the days the station reported. Returns the prior if ``sums`` is empty.
    """
    station_count = len(block.believed)
    if not len(sums):
        zero_scores = np.zeros((len(block.days), NUM_PATTERNS))
        return (
            block.believed,
            np.zeros((station_count, 3)),
            np.full(station_count, _NOISE_VARIANCE),
            zero_scores,
        )
    sums = sums.sort_by("day")
    day_indices = np.searchsorted(sums["day"].to_numpy(), block.days)
    scores, covariance = _estimate_scores(
        sums["sums"].take(day_indices).combine_chunks()
    )
    design_matrix = np.hstack([scores, block.waves])
    moments = _outer(design_matrix, design_matrix)
    moments[:, :NUM_PATTERNS, :NUM_PATTERNS] += covariance
    gram = np.tensordot(block.seen.T, moments, 1)
    xty = block.values.T @ design_matrix

    penalty = np.array([*[_PRIOR_DAYS] * NUM_PATTERNS, 1e-3, WAVE_PRIOR, WAVE_PRIOR])
    prior_term = penalty * np.pad(block.believed, [(0, 0), (0, 3)])
    weights = np.linalg.solve(gram + np.diag(penalty), (xty + prior_term)[..., None])[
        ..., 0
    ]
    explained_ss = np.sum(
        weights * (2 * xty - np.einsum("sij,sj->si", gram, weights)), axis=1
    )
    residual_ss = np.maximum((block.values**2).sum(axis=0) - explained_ss, 0)
    noise_variance = (residual_ss + _PRIOR_DAYS * _NOISE_VARIANCE) / (
        block.seen.sum(axis=0) + _PRIOR_DAYS
    )
    return *np.hsplit(weights, [NUM_PATTERNS]), noise_variance, scores


def _outer(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a[:, :, None] * b[:, None, :]
