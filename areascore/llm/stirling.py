"""Generalised Stirling numbers ``S(c, t)`` for the Chinese restaurant process.

``S(c, t)`` is the total weight of all seating arrangements of c customers at t tables. The
recurrence computes a full row in time quadratic in ``c``. A single entry can also be expressed as
a coefficient of a power series in ``z``, with discount ``d``::

    S(c, t) = (c - 1)! / ((t - 1)! d ** (t - 1)) * [z ** (c - 1)] F(z)
    F(z) = (1 - z) ** (d - 1) * (1 - (1 - z) ** d) ** (t - 1)

Cauchy's integral formula gives that coefficient in time independent of ``c``. The contour passes
through the saddle point to minimise cancellation. The two methods agree up to rounding error.
"""

import math
from collections.abc import Callable

import numpy as np

BISECTIONS = 40
# In the s = -log z plane, the contour is a ray and its complex conjugate, meeting at Im s = +/-pi.
RAY = np.exp(5j * np.pi / 8)
# The integrand falls below rounding error after PEAK_WIDTHS peak widths plus TAIL_STEPS / c.
PEAK_WIDTHS, TAIL_STEPS = 12, 100
NODES, NODE_WEIGHTS = np.polynomial.legendre.leggauss(64)


def next_log_stirling_row(log_row: np.ndarray, discount: float) -> np.ndarray:
    """Compute ``log S(c + 1, 1..c + 1)`` from ``log S(c, 1..c)`` using the recurrence."""
    n_customers = len(log_row)
    log_join_weights = log_row + np.log(
        n_customers - discount * np.arange(1, n_customers + 1)
    )
    return np.concatenate(
        [log_join_weights[:1], np.logaddexp(log_join_weights[1:], log_row[:-1]), [0.0]]
    )


def log_stirling(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the logs of ``S(c, t) / (c - 1)!`` and ``S(c, t + 1) / S(c, t)`` for ``1 <= t <= c``.

    The factorial is divided out because, with billions of customers, it would leave too little
    precision to distinguish between counts.
    """
    log_values = -_log_factorials(tables - 1) - (tables - 1) * math.log(discount)
    log_ratios = np.full(len(log_values), -np.inf)
    has_shared_table = tables < customers
    power = customers[has_shared_table, None] - 1
    extra_tables = tables[has_shared_table, None] - 1
    log_coeffs, log_coeff_ratios = _log_coefficients(power, extra_tables, discount)
    log_values[has_shared_table] += log_coeffs
    log_values[~has_shared_table] += (tables[~has_shared_table] - 1) * math.log(
        discount
    )
    log_ratios[has_shared_table] = log_coeff_ratios - np.log(
        tables[has_shared_table] * discount
    )
    return log_values, log_ratios


def solve_tilt(
    mean_fn: Callable[[np.ndarray, np.ndarray], np.ndarray], wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Bisect for ``(z / (1 - z), log(1 - z))`` where the increasing ``mean_fn`` is ``wanted``."""
    logit, step = np.zeros(wanted.shape), 64.0
    for _ in range(BISECTIONS):
        odds = np.exp(logit)
        log1m_z = -np.log1p(odds)
        logit += np.where(mean_fn(odds, log1m_z) < wanted, step, -step)
        step /= 2
    return odds, log1m_z


def _log_factorials(numbers: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.lgamma, (numbers + 1).tolist()), float)


def _log_coefficients(
    power: np.ndarray, extra_tables: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log coefficient and the log ratio of the coefficients for ``t + 1`` and ``t``.

    ``power`` and ``extra_tables`` are column vectors of ``c - 1`` and ``t - 1``.
    """

    def mean_table_size(odds: np.ndarray, log1m_z: np.ndarray) -> np.ndarray:
        return discount * odds / np.expm1(-discount * log1m_z)

    def log_integrand(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        log_complement = np.log(-np.expm1(-s))
        table_factor = -np.expm1(discount * log_complement)
        return (
            power * s
            + (discount - 1) * log_complement
            + extra_tables * np.log(table_factor),
            table_factor,
        )

    odds, log1m_z = solve_tilt(
        lambda o, r: (1 - discount) * o + extra_tables * mean_table_size(o, r), power
    )
    saddle = np.log1p(1 / odds)
    first_mean = (1 - discount) * odds
    mean_size = mean_table_size(odds, log1m_z)
    width = (
        first_mean * (1 + odds)
        + extra_tables * mean_size * (1 + first_mean - mean_size)
    ) ** -0.5
    length = np.minimum(PEAK_WIDTHS * width + TAIL_STEPS / power, np.pi / RAY.imag)
    # Sinh spacing of the quadrature nodes resolves both the narrow peak and the long tail.
    half_span = np.arcsinh(length / width) / 2
    scaled_nodes, (log_peak, _) = half_span * (NODES + 1), log_integrand(saddle)
    log_values, table_factor = log_integrand(
        saddle + RAY * width * np.sinh(scaled_nodes)
    )
    terms = (
        np.exp(log_values - log_peak)
        * RAY
        * (NODE_WEIGHTS * half_span * width * np.cosh(scaled_nodes))
    )
    integral = terms.imag.sum(axis=1)
    next_integral = (terms * table_factor).imag.sum(axis=1)
    return log_peak[:, 0] + np.log(integral / np.pi), np.log(next_integral / integral)
