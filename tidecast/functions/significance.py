"""P-values for the drift tests."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import expr, pandas_udf

from tidecast.functions.numeric import INFINITY

_CELLS_PER_PASS = 50_000
_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"


def chi_square_p_value(statistic: str, dof: str) -> str:
    """Compute the upper-tail chi-square p-value using the Commons Math library that ships with Spark."""
    p_value = f"reflect('{_SPECIAL_FUNCTIONS_PACKAGE}.Gamma', 'regularizedGammaQ', ({dof}) / 2D, {statistic} / 2D)"
    return f"CASE WHEN {dof} < 1 THEN 1D WHEN {statistic} = {INFINITY} THEN 0D ELSE double({p_value}) END"


def normal_two_sided_p_value(statistic: str) -> str:
    return f"double(reflect('{_SPECIAL_FUNCTIONS_PACKAGE}.Erf', 'erfc', {statistic} / sqrt(2D)))"


def _lattice_path_p_values(
    n: np.ndarray, m: np.ndarray, scaled_stat: np.ndarray
) -> np.ndarray:
    """Compute the fraction of lattice paths from (0, 0) to (n, m) where ``|i * m - j * n|`` reaches ``scaled_stat``.

    Requires n <= m. The recurrence uses probabilities rather than path counts (Viehmann 2021), which avoids overflow
    and keeps small p-values precise. It iterates once per value of the smaller sample. Along the larger sample it is
    linear, and is solved by recursive doubling within the band where some path is still below ``scaled_stat``.
    """
    hit_probs = (np.arange(m.max() + 1) * n[:, None] >= scaled_stat[:, None]).astype(
        float
    )
    p_values = np.ones(len(n))
    for i in range(1, n.max() + 1):
        band = slice(
            max(((i * m - scaled_stat) // n).min(), 0),
            min(((i * m + scaled_stat) // n).max(), m.max()) + 1,
        )
        j = np.arange(band.start, band.stop)
        in_band = np.abs(i * m[:, None] - j * n[:, None]) < scaled_stat[:, None]
        probs = np.where(in_band, hit_probs[:, band] * (i / (i + j)), 1)
        coeffs = in_band * (j / (i + j))
        for step in 2 ** np.arange(len(j).bit_length()):
            probs[:, step:] += coeffs[:, step:] * probs[:, :-step]
            coeffs[:, step:] *= coeffs[:, :-step]
        hit_probs[:, band] = probs
        p_values[n == i] = hit_probs[n == i, m[n == i]]
    return p_values


def ks_p_values(
    n_baseline: np.ndarray, n_current: np.ndarray, scaled_stat: np.ndarray
) -> np.ndarray:
    """Compute exact two-sided Kolmogorov-Smirnov p-values. ``scaled_stat`` is the statistic times both sample sizes."""
    params = np.column_stack(
        [
            np.maximum(n_baseline, n_current),
            np.minimum(n_baseline, n_current),
            scaled_stat,
        ]
    )
    unique_params, inverse = np.unique(
        params.astype(np.int64), axis=0, return_inverse=True
    )
    p_values = np.ones(len(unique_params))
    end = len(unique_params)
    while end:
        start = max(end - 1 - _CELLS_PER_PASS // unique_params[end - 1, 0], 0)
        m, n, stats = unique_params[start:end].T
        p_values[start:end], end = _lattice_path_p_values(n, m, stats), start
    return np.clip(p_values, 0, 1)[inverse.ravel()]


def ks_tail(
    n_baseline: str,
    n_current: str,
    scaled_stat: str,
    max_sizes: tuple[int, int] | None = None,
) -> Column:
    """Return the KS p-value as a column; null where ``scaled_stat`` is null.

    If the maximum sample sizes in ``max_sizes`` are small enough, all p-values are inlined in the query plan as a
    lookup table, which avoids a Python UDF.
    """
    if max_sizes and max_sizes[0] * max_sizes[1] <= 72:
        max_n, max_m = max_sizes
        n, m, stats = np.indices((max_n, max_m, max_n * max_m + 1)).reshape(3, -1)
        lookup_table = ", ".join(
            f"{p_value!r}D" for p_value in ks_p_values(n + 1, m + 1, stats).tolist()
        )
        index = f"(({n_baseline} - 1) * {max_m} + {n_current} - 1) * {max_n * max_m + 1} + {scaled_stat}"
        return expr(f"get(array({lookup_table}), int({index}))")

    @pandas_udf("double")
    def ks_p_value(n: pd.Series, m: pd.Series, stats: pd.Series) -> pd.Series:
        valid = stats.notna()
        return pd.Series(
            ks_p_values(n[valid], m[valid], stats[valid]), stats.index[valid]
        ).reindex(stats.index)

    return ks_p_value(expr(n_baseline), expr(n_current), expr(scaled_stat))
