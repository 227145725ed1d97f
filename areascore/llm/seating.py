"""Gibbs sampling steps for a Pitman-Yor Chinese restaurant process, vectorized over dishes.

Prediction needs only the table count ``t`` for a dish with ``c`` customers. Marginalizing over
seating arrangements, the table counts of a restaurant with discount ``d`` and strength ``s`` have
probability (Teh, 2006)::

    s (s + d) ... (s + (T - 1) d) * product over dishes of S(c, t) * parent(dish) ** t

up to a constant, where ``T`` is the total table count and ``S`` are generalized Stirling numbers.
The first factor couples the dishes. It is a moment of a gamma variable, so given an auxiliary ``g ~
Gamma(s / d + T)`` they are independent, with ``P(t)`` proportional to ``S(c, t) * (d * g *
parent(dish)) ** t``. One restaurant can therefore be resampled by many tasks in parallel.

All randomness comes from hashing a per-row seed, so samples do not depend on partitioning or retries.
"""

from typing import NamedTuple

import numpy as np

from areascore.llm.stirling import log_stirling, next_log_stirling_row, solve_tilt
from areascore.llm.words import chained

# Up to this many customers, enumerating all table counts is cheaper than rejection sampling.
# Both methods sample from the same distribution.
MAX_LISTED_CUSTOMERS = 256
LARGE_COUNTS_PER_BATCH = 2048


class _EnvelopeSegment(NamedTuple):
    """A linear upper bound on each dish's log mass over table counts ``first`` to ``last``."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    level: np.ndarray
    rise: np.ndarray

    def at(self, tables: np.ndarray) -> np.ndarray:
        return self.level + self.rise * (tables - self.anchor)

    def log_total(self) -> np.ndarray:
        mode, decay_rate, range_mass = self._descent()
        return self.at(mode) + np.log(range_mass / -np.expm1(-decay_rate))

    def draw(self, uniforms: np.ndarray) -> np.ndarray:
        mode, decay_rate, range_mass = self._descent()
        steps = np.minimum(
            -np.log1p(-uniforms * range_mass) // decay_rate, self.last - self.first
        )
        return (mode + np.where(self.rise > 0, -steps, steps)).astype(np.int64)

    def _descent(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the geometric distribution's mode, decay rate, and mass within the segment."""
        decay_rate = np.maximum(np.abs(self.rise), 1e-100)
        range_mass = -np.expm1(-decay_rate * (self.last - self.first + 1))
        return np.where(self.rise > 0, self.last, self.first), decay_rate, range_mass


def sample_new_table_weights(
    tables: np.ndarray, discount: float, strength: float, seeds: np.ndarray
) -> np.ndarray:
    """Sample each restaurant's new-table weight ``d * g`` given its table count."""
    return discount * _sample_gamma(strength / discount + tables, seeds)


def sample_table_counts(
    customers: np.ndarray, weights: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    """Sample each dish's table count ``t`` in proportion to ``S(customers, t) * weight ** t``."""
    tables = np.ones(len(customers), np.int64)
    is_large = customers > MAX_LISTED_CUSTOMERS
    large_rows = np.flatnonzero(is_large)
    for start in range(0, len(large_rows), LARGE_COUNTS_PER_BATCH):
        rows = large_rows[start : start + LARGE_COUNTS_PER_BATCH]
        tables[rows] = _rejection_sample_table_counts(
            customers[rows], weights[rows], discount, seeds[rows]
        )
    log_row = np.zeros(1)
    uniforms = _sample_uniform(seeds, 0)
    for count in np.unique(customers[~is_large & (customers > 1)]):
        while len(log_row) < count:
            log_row = next_log_stirling_row(log_row, discount)
        rows = np.flatnonzero(customers == count)
        log_masses = log_row + np.log(weights[rows, None]) * np.arange(count)
        cum_masses = np.exp(log_masses - log_masses.max(axis=1, keepdims=True)).cumsum(
            axis=1
        )
        tables[rows] += (cum_masses < uniforms[rows, None] * cum_masses[:, -1:]).sum(
            axis=1
        )
    return tables


def _rejection_sample_table_counts(
    customers: np.ndarray, weights: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    """Rejection-sample table counts, using about three Stirling numbers for any customer count.

    The distribution is log-concave, so a line through the log masses of two adjacent counts bounds
    all others from above. One such line on each side of the mean gives a piecewise geometric proposal.
    """
    customers, pending = customers.astype(np.int64), np.arange(len(customers))

    def log_mass(rows: np.ndarray, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        log_value, slope = log_stirling(customers[rows], tables, discount)
        return log_value + tables * np.log(weights[rows]), slope + np.log(weights[rows])

    def build_segment(
        first: np.ndarray, last: np.ndarray, approx_anchor: np.ndarray
    ) -> _EnvelopeSegment:
        anchor = np.clip(approx_anchor, 1, customers - 1).astype(np.int64)
        return _EnvelopeSegment(first, last, anchor, *log_mass(pending, anchor))

    mean, std = _approx_moments(customers, weights, discount)
    split_point = np.clip(mean, 1, customers - 1).astype(np.int64)
    left = build_segment(np.ones_like(split_point), split_point, mean - std)
    right = build_segment(split_point + 1, customers, mean + std)
    log_prob_left = -np.logaddexp(0, right.log_total() - left.log_total())

    tables, stream = np.empty_like(customers), 0
    while len(pending):
        u_segment, u_proposal, u_accept = (
            _sample_uniform(seeds[pending], stream + i) for i in range(3)
        )
        is_left = np.log(u_segment) < log_prob_left[pending]
        segment = _EnvelopeSegment(
            *(np.where(is_left, a[pending], b[pending]) for a, b in zip(left, right))
        )
        tables[pending] = proposals = segment.draw(u_proposal)
        pending = pending[
            segment.at(proposals) + np.log(u_accept) > log_mass(pending, proposals)[0]
        ]
        stream += 3
    return tables


def _approx_moments(
    customers: np.ndarray, weights: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the table count's mean and standard deviation. Errors only add rejections.

    Table sizes form a Poisson process, exponentially tilted by ``z ** size`` to match the total.
    """

    def expected_customers(odds: np.ndarray, log_complement: np.ndarray) -> np.ndarray:
        return odds * (1 - discount + weights * np.exp(discount * log_complement))

    odds, log_complement = solve_tilt(expected_customers, customers - 1)
    other_tables = -weights / discount * np.expm1(discount * log_complement)
    n_at_first = (1 - discount) * odds
    n_at_others = odds * weights * np.exp(discount * log_complement)
    variance = other_tables - n_at_others**2 / (
        n_at_others * (1 + n_at_first) + n_at_first * (1 + odds)
    )
    return 1 + other_tables, np.sqrt(np.maximum(variance, 0))


def _sample_gamma(shapes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sample gamma variates with shape >= 1 using the Marsaglia-Tsang rejection method."""
    samples = np.empty(len(shapes))
    pending = np.arange(len(shapes))
    stream = 0
    while len(pending):
        scale = shapes[pending] - 1 / 3
        normal = _sample_normal(seeds[pending], stream)
        cube = np.maximum(1 + normal / np.sqrt(9 * scale), 1e-100) ** 3
        bound = normal**2 / 2 + scale * (1 - cube + np.log(cube))
        samples[pending] = scale * cube
        pending = pending[np.log(_sample_uniform(seeds[pending], stream + 2)) >= bound]
        stream += 3
    return samples


def _sample_normal(seeds: np.ndarray, stream: int) -> np.ndarray:
    """Sample standard normals with the Box-Muller transform, using ``stream`` and ``stream + 1``."""
    radius = np.sqrt(-2 * np.log(_sample_uniform(seeds, stream)))
    return radius * np.cos(2 * np.pi * _sample_uniform(seeds, stream + 1))


def _sample_uniform(seeds: np.ndarray, stream: int) -> np.ndarray:
    """Sample uniformly from the open interval (0, 1), independently for each seed and stream."""
    return ((chained(seeds.view(np.uint64), np.uint64(stream)) >> 12) + 0.5) / 2**52
