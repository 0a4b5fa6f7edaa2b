"""Lasting changes of a series' level: the cheapest cutting into stretches of constant level."""

from __future__ import annotations

import numpy as np

#: Days in a stretch, at least.
SHORTEST = 30
#: What a cut costs, as a share of the squared deviations of the uncut series.
PRICE = 0.05


def cheapest_cuts(values: np.ndarray, shortest: int = SHORTEST, price: float = PRICE) -> list[int]:
    """First positions of all stretches but the first.

    A cutting costs the squared deviations from each stretch's mean plus the
    price of its cuts.  Prefix sums give any stretch's cost at once, and
    dynamic programming over the last cut finds the cheapest cutting; equally
    cheap ones go by fewer, then earlier cuts.  Short and constant series have
    no cuts.
    """
    n = len(values)
    if n < 2 * shortest or values.min() == values.max():
        return []
    values = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values * values))
    whole = squares[-1]
    cost, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = -price * whole  # the first stretch needs no cut
    for end in range(shortest, n + 1):
        starts = np.arange(0, end - shortest + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = cost[starts] + spread + price * whole
        # Sums in another order differ by rounding only.
        equal = np.flatnonzero(total <= total.min() + 1e-12 * whole)
        start = min(equal.tolist(), key=lambda s: (len(cuts[s]) + (s > 0), cuts[s] + (s,) * (s > 0)))
        cost[end], cuts[end] = total[start], cuts[start] + (start,) * (start > 0)
    return list(cuts[n])
