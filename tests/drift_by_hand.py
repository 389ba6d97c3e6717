"""Reference implementations of the five drift tests, operating on Python lists."""

import math
from collections import Counter
from functools import cache

import numpy as np


def _scaled_ecdf_differences(baseline, current):
    points = np.unique([*baseline, *current])
    baseline_ranks, current_ranks = (
        np.searchsorted(np.sort(data), points, "right") for data in (baseline, current)
    )
    return points, np.abs(baseline_ranks * len(current) - current_ranks * len(baseline))


@cache
def ks_share(n, m, gap):
    """Return the exact KS p-value by counting, in integers, the orderings whose scaled distance stays below ``gap``."""
    paths = [1] + [0] * m
    for i in range(n + 1):
        for j in range(m + 1):
            paths[j] = (paths[j] + (paths[j - 1] if j else 0)) * (
                abs(i * m - j * n) < gap
            )
    return (math.comb(n + m, n) - paths[m]) / math.comb(n + m, n)


def ks_statistic(baseline, current):
    return _scaled_ecdf_differences(baseline, current)[1].max() / (
        len(baseline) * len(current)
    )


def ks(baseline, current):
    return ks_statistic(baseline, current), ks_share(
        len(baseline),
        len(current),
        int(_scaled_ecdf_differences(baseline, current)[1].max()),
    )


def chi_square(baseline, current):
    baseline_counts = Counter(baseline)
    current_counts = Counter(current)
    if set(current_counts) - set(baseline_counts):
        return math.inf, 0.0
    expected = {
        value: count * len(current) / len(baseline)
        for value, count in baseline_counts.items()
    }
    x = sum(
        (current_counts[value] - count) ** 2 / count
        for value, count in expected.items()
    )
    p_df1 = math.erfc(math.sqrt(x / 2))
    p_df2 = math.exp(-x / 2)
    return (
        x,
        [
            1.0,
            p_df1,
            p_df2,
            p_df1 + math.sqrt(2 * x / math.pi) * p_df2,
            (1 + x / 2) * p_df2,
        ][len(baseline_counts) - 1],
    )


def z(baseline, current):
    positive_class = max([*baseline, *current])
    p1, p2, pooled = (
        np.mean(np.array(data) == positive_class)
        for data in (baseline, current, [*baseline, *current])
    )
    if pooled == 1:
        return 0.0, 1.0
    statistic = abs(p1 - p2) / math.sqrt(
        pooled * (1 - pooled) * (1 / len(baseline) + 1 / len(current))
    )
    return statistic, math.erfc(statistic / math.sqrt(2))


def wasserstein(baseline, current):
    points, ecdf_diffs = _scaled_ecdf_differences(baseline, current)
    area = np.sum(ecdf_diffs[:-1] * np.diff(points)) / (len(baseline) * len(current))
    return area / max(np.std(np.array(baseline) - baseline[0]), 0.001), None


def jensen_shannon(baseline, current):
    pmfs = [
        {value: count / len(data) for value, count in Counter(data).items()}
        for data in (baseline, current)
    ]
    mixture = {
        value: (pmfs[0].get(value, 0) + pmfs[1].get(value, 0)) / 2
        for value in {*baseline, *current}
    }
    return (
        math.sqrt(
            sum(
                p * math.log(p / mixture[value])
                for pmf in pmfs
                for value, p in pmf.items()
            )
            / 2
        ),
        None,
    )


def run_auto_selected_test(baseline, current):
    """Select a test by baseline size and cardinality, and return its name, statistic, p-value and drift flag."""
    n_distinct = len({*baseline, *current})
    if len(baseline) > 1000:
        test = wasserstein if n_distinct > 5 else jensen_shannon
    else:
        test = ks if n_distinct > 5 else chi_square if n_distinct > 2 else z
    statistic, p_value = test(baseline, current)
    return (
        test.__name__,
        statistic,
        p_value,
        bool(statistic >= 0.1 if p_value is None else p_value < 0.05),
    )
