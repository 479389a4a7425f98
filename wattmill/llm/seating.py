"""Gibbs sampling of per-word table counts in a Chinese restaurant process (CRP).

Predictions depend on the table assignments only through these counts. Given the CRP's auxiliary gamma variable and
the word's parent probability, the unnormalised probability that ``c`` customers occupy ``t`` tables is
``S(c, t) * table_weight**t``. Here ``S`` is a generalised Stirling number and ``table_weight`` is the product of the
discount, the gamma variable and the parent probability (Teh, 2006; Buntine and Hutter, 2010). The counts are
conditionally independent, so they can be resampled in parallel across executors.
"""

import numpy as np

from wattmill.llm.batches import find_runs

MAX_EXACT_CUSTOMERS = 512


def log_stirling(discount: float, max_customers: int) -> np.ndarray:
    """Return log generalised Stirling numbers for ``c`` customers and ``t`` tables, indexed by ``[c, t]``."""
    log_weights = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_weights[0, 0] = 0
    for n in range(max_customers):
        existing_table_term = log_weights[n, 1 : n + 1] + np.log(
            n - discount * np.arange(1, n + 1)
        )
        log_weights[n + 1, 1 : n + 2] = np.logaddexp(
            log_weights[n, : n + 1], np.append(existing_table_term, -np.inf)
        )
    return log_weights


def sample_table_counts(
    customers: np.ndarray,
    table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each word's table count given its customer count.

    Sampling is exact up to `MAX_EXACT_CUSTOMERS`. Above that, predictions are barely sensitive to the table count,
    so samples match the mean and variance of the distribution's saddle-point approximation.
    """
    table_weight = np.maximum(np.broadcast_to(table_weight, customers.shape), 1e-100)
    tables = np.minimum(customers, 1)
    use_approx = customers > MAX_EXACT_CUSTOMERS
    tables[use_approx] = _sample_approx_table_counts(
        customers[use_approx], table_weight[use_approx], discount, rng
    )

    exact_idx = np.flatnonzero((customers > 1) & ~use_approx)
    exact_idx = exact_idx[
        np.argsort(customers[exact_idx].astype(np.uint16), stable=True)
    ]
    stirling = log_stirling(discount, customers[exact_idx].max(initial=0))
    for start, length in zip(*find_runs(customers[exact_idx]), strict=True):
        group_idx = exact_idx[start : start + length]
        support = np.arange(1, customers[group_idx[0]] + 1)
        logits = stirling[len(support), support, None] + support[:, None] * np.log(
            table_weight[group_idx]
        )
        cumulative = np.exp(np.maximum(logits - logits.max(axis=0), -60)).cumsum(axis=0)
        tables[group_idx] = 1 + (cumulative < rng.random(length) * cumulative[-1]).sum(
            axis=0
        )
    return tables


def _sample_approx_table_counts(
    customers: np.ndarray,
    table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts using a saddle-point approximation.

    Tables after the first form a Poisson process over table sizes, exponentially tilted so that the expected total
    customer count equals ``customers``.
    """
    low = np.full(len(customers), -60.0)
    high = np.zeros(len(customers))
    for _ in range(50):
        mid = (low + high) / 2
        one_minus_tilt, tilt = np.exp(mid), -np.expm1(mid)
        first_table_size = 1 + (1 - discount) * tilt / one_minus_tilt
        other_tables_size = table_weight * tilt * one_minus_tilt ** (discount - 1)
        exceeds_target = first_table_size + other_tables_size > customers
        low = np.where(exceeds_target, mid, low)
        high = np.where(exceeds_target, high, mid)
    mean = table_weight / discount * -np.expm1(discount * mid)
    customer_variance = (
        other_tables_size * (1 - discount * tilt) + first_table_size - 1
    ) / one_minus_tilt
    success_prob = np.maximum(other_tables_size**2 / customer_variance / mean, 1e-12)
    trials = np.clip(np.ceil(mean / success_prob), 1, customers - 1).astype(np.int64)
    return 1 + rng.binomial(trials, np.minimum(mean / trials, 1))
