"""Exact two-sample drift tests, computed per group.

Input samples are in long format, with a ``value`` column and an ``is_current`` flag. They are first reduced to counts
per distinct value, and all tests aggregate over those counts. Set ``bounded`` when each group has few distinct values
(e.g. one per day), so a plain window is safe. Otherwise, groups are range-partitioned by value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tidecast.functions.numeric import INFINITY
from tidecast.functions.significance import (
    chi_square_p_value,
    ks_tail,
    normal_two_sided_p_value,
)
from tidecast.functions.sql import (
    ALL_ROWS,
    ROWS_BEFORE_CURRENT,
    with_columns,
    literal,
    over,
    aggregate_by,
)
from tidecast.operators.running import add_running_aggregates, add_range_blocks

# Drift is flagged for a p-value below the significance level or a distance at or above the threshold.
SIGNIFICANCE_LEVEL = 0.05
DISTANCE_THRESHOLD = 0.1
# Lower bound on the baseline standard deviation used to normalize distances.
MIN_STDDEV = 0.001
# Thresholds that determine which test is used.
SMALL_BASELINE_ROWS = 1000
LOW_CARDINALITY_THRESHOLD = 5
# Minimum fraction of drifted columns needed to flag the whole dataset.
DATASET_DRIFT_SHARE = 0.5

SAMPLE_SIZE_COLUMNS = ("n_baseline", "n_current")
COUNT_AGGREGATES = {
    "in_baseline": "count_if(NOT is_current)",
    "in_current": "count_if(is_current)",
}

_NUM_CATEGORY_BLOCKS = 1024
_SAMPLE_SIZE_SOURCES = {"n_baseline": "in_baseline", "n_current": "in_current"}
_HAS_BOTH_SAMPLES = "n_baseline > 0 AND n_current > 0"
# An exact p-value can equal the significance level; round so floating-point error cannot push it below.
_IS_SIGNIFICANT = f"round(p_value, 14) < {literal(SIGNIFICANCE_LEVEL)}"
_EXCEEDS_DISTANCE_THRESHOLD = f"drift_score >= {literal(DISTANCE_THRESHOLD)}"

# Aggregates over the output of ``compute_cumulative_counts``. The difference between the two empirical CDFs is taken
# just below each value. Scaling it by both sample sizes makes it an integer, as the exact KS p-value requires.
_SCALED_CDF_DIFF = "abs(coalesce(below_baseline, 0D) * n_current - coalesce(below_current, 0D) * n_baseline)"
_SIZE_PRODUCT = "(double(n_baseline) * n_current)"
KS_STATISTIC = f"max({_SCALED_CDF_DIFF} / {_SIZE_PRODUCT})"
WASSERSTEIN_DISTANCE = f"coalesce(sum({_SCALED_CDF_DIFF} / {_SIZE_PRODUCT} * (value - previous_value)), 0D)"

# The second variance term corrects for rounding error in the mean, which matters for large, near-constant values.
_CENTERED_VALUE = "(value - baseline_sum / n_baseline)"
_BASELINE_VARIANCE = f"""
    sum(in_baseline * {_CENTERED_VALUE} * {_CENTERED_VALUE}) / n_baseline - pow(sum(in_baseline * {_CENTERED_VALUE}) / n_baseline, 2)"""
_BASELINE_SCALE = (
    f"greatest({literal(MIN_STDDEV)}, sqrt(greatest(0D, {_BASELINE_VARIANCE})))"
)

_EXPECTED_COUNT = "(double(in_baseline) * n_current / n_baseline)"
_CHI_SQUARE = f"sum(IF(in_baseline = 0, {INFINITY}, pow(in_current - {_EXPECTED_COUNT}, 2) / {_EXPECTED_COUNT}))"

_P = "(in_baseline / n_baseline)"
_Q = "(in_current / n_current)"
_JENSEN_SHANNON = f"""sqrt(greatest(0D, sum(
    IF(in_baseline = 0, 0D, {_P} * ln(2 * {_P} / ({_P} + {_Q}))) +
    IF(in_current = 0, 0D, {_Q} * ln(2 * {_Q} / ({_P} + {_Q})))) / 2))"""

_POOLED_PROPORTION = "((hits_baseline + hits_current) / (n_baseline + n_current))"
_Z_STATISTIC = f"""coalesce(try_divide(
    abs(hits_baseline / n_baseline - hits_current / n_current),
    sqrt({_POOLED_PROPORTION} * (1 - {_POOLED_PROPORTION}) * (1 / n_baseline + 1 / n_current))), 0D)"""


def label_baseline_and_current(
    df: DataFrame, baseline_condition: str, current_condition: str
) -> DataFrame:
    """Keep the rows that match either SQL condition and add the ``is_current`` flag."""
    return df.filter(f"({baseline_condition}) OR ({current_condition})").selectExpr(
        "*", f"({current_condition}) AS is_current"
    )


def count_values(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate_by(
        samples.filter("value IS NOT NULL"), [*keys, "value"], COUNT_AGGREGATES
    )


def _replicate_totals_per_block(
    blocked_df: DataFrame, keys: Sequence[str], total_exprs: Mapping[str, str]
) -> DataFrame:
    """Replicate each group's totals per block, so joining them back does not put the whole group in one partition."""
    block_totals = aggregate_by(
        blocked_df,
        ["block", *keys],
        {name: f"sum({expr})" for name, expr in total_exprs.items()},
    )
    return with_columns(
        block_totals, {name: f"sum({name}) {over(keys)}" for name in total_exprs}
    ).filter(_HAS_BOTH_SAMPLES)


def compute_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], bounded: bool
) -> DataFrame:
    """Add the group's sample sizes and the cumulative counts below each value to the value counts.

    Groups missing either the baseline or the current sample are dropped.
    """
    total_exprs = _SAMPLE_SIZE_SOURCES | {"baseline_sum": "in_baseline * value"}
    running_aggs = {
        "below_baseline": ("sum", "in_baseline"),
        "below_current": ("sum", "in_current"),
        "previous_value": ("max", "value"),
    }
    if bounded:
        group_window = over(keys, "value", ALL_ROWS)
        preceding_window = over(keys, "value", ROWS_BEFORE_CURRENT)
        sum_exprs = {
            name: f"sum({expr}) {group_window}" for name, expr in total_exprs.items()
        }
        cumulative_exprs = {
            name: f"{function}({expr}) {preceding_window}"
            for name, (function, expr) in running_aggs.items()
        }
        return with_columns(counts, sum_exprs | cumulative_exprs).filter(
            _HAS_BOTH_SAMPLES
        )

    blocked_df = add_range_blocks(counts, keys, ["value"])
    cumulative_df = add_running_aggregates(
        blocked_df,
        keys,
        ["value"],
        running_aggs,
        include_current=False,
        keep_tasks=True,
    )
    return cumulative_df.join(
        _replicate_totals_per_block(blocked_df, keys, total_exprs), ["block", *keys]
    )


def _count_categories(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return value counts with their group's sample sizes, for tests on categorical values."""
    blocked_df = count_values(samples, keys).selectExpr(
        "*", f"hash(value) & {_NUM_CATEGORY_BLOCKS - 1} AS block"
    )
    return blocked_df.join(
        _replicate_totals_per_block(blocked_df, keys, _SAMPLE_SIZE_SOURCES),
        ["block", *keys],
    )


def run_ks_test(
    samples: DataFrame, keys: Sequence[str], bounded: bool = False
) -> DataFrame:
    """Compute the two-sample Kolmogorov-Smirnov statistic and its exact two-sided p-value."""
    cumulative_df = compute_cumulative_counts(
        count_values(samples, keys), keys, bounded
    )
    stats_df = aggregate_by(
        cumulative_df,
        [*keys, *SAMPLE_SIZE_COLUMNS],
        {"statistic": KS_STATISTIC, "gap": f"max({_SCALED_CDF_DIFF})"},
    )
    results_df = stats_df.withColumn(
        "p_value", ks_tail(*SAMPLE_SIZE_COLUMNS, "gap")
    ).drop("gap")
    return results_df.selectExpr("*", f"{_IS_SIGNIFICANT} AS drifted")


def chi_square(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a chi-square goodness-of-fit test of the current class counts against the scaled baseline counts.

    A class that is absent from the baseline always counts as drift.
    """
    aggs = {"n_classes": "int(count(*))", "statistic": _CHI_SQUARE}
    stats_df = aggregate_by(
        _count_categories(samples, keys), [*keys, *SAMPLE_SIZE_COLUMNS], aggs
    )
    results_df = stats_df.selectExpr(
        "*", f"{chi_square_p_value('statistic', 'n_classes - 1')} AS p_value"
    )
    return results_df.selectExpr("*", f"{_IS_SIGNIFICANT} AS drifted")


def run_proportion_z_test(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a pooled two-proportion z-test on a boolean ``value`` column."""
    count_aggs = {
        "n_baseline": "count_if(NOT is_current)",
        "n_current": "count_if(is_current)",
        "hits_baseline": "count_if(value AND NOT is_current)",
        "hits_current": "count_if(value AND is_current)",
    }
    totals_df = aggregate_by(
        samples.filter("value IS NOT NULL"), keys, count_aggs
    ).filter(_HAS_BOTH_SAMPLES)
    stats_df = totals_df.selectExpr(
        *keys,
        *SAMPLE_SIZE_COLUMNS,
        "hits_baseline / n_baseline AS share_baseline",
        "hits_current / n_current AS share_current",
        f"{_Z_STATISTIC} AS statistic",
    )
    results_df = stats_df.selectExpr(
        "*", f"{normal_two_sided_p_value('statistic')} AS p_value"
    )
    return results_df.selectExpr("*", f"{_IS_SIGNIFICANT} AS drifted")


def wasserstein(
    samples: DataFrame, keys: Sequence[str], bounded: bool = False
) -> DataFrame:
    """Compute the Wasserstein distance, and normalize it by the baseline standard deviation as ``drift_score``."""
    cumulative_df = compute_cumulative_counts(
        count_values(samples, keys), keys, bounded
    )
    aggs = {
        "distance": WASSERSTEIN_DISTANCE,
        "drift_score": f"{WASSERSTEIN_DISTANCE} / {_BASELINE_SCALE}",
    }
    return aggregate_by(cumulative_df, [*keys, *SAMPLE_SIZE_COLUMNS], aggs).selectExpr(
        "*", f"{_EXCEEDS_DISTANCE_THRESHOLD} AS drifted"
    )


def jensen_shannon(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the Jensen-Shannon distance (natural log) between the two samples' class distributions."""
    aggs = {"n_classes": "int(count(*))", "drift_score": _JENSEN_SHANNON}
    return aggregate_by(
        _count_categories(samples, keys), [*keys, *SAMPLE_SIZE_COLUMNS], aggs
    ).selectExpr("*", f"{_EXCEEDS_DISTANCE_THRESHOLD} AS drifted")


def detect_column_drift(
    samples: DataFrame,
    keys: Sequence[str],
    max_sample_sizes: tuple[int, int] | None = None,
) -> DataFrame:
    """Test each group for drift, choosing the method by baseline size and cardinality.

    Small baselines use a significance test, with the p-value as ``drift_score``. Large baselines would make any
    difference significant, so they use a distance metric. Pass ``max_sample_sizes`` if upper bounds are known.
    """
    cumulative_df = compute_cumulative_counts(
        count_values(samples, keys), keys, bounded=max_sample_sizes is not None
    )
    stats_df = aggregate_by(
        cumulative_df,
        [*keys, *SAMPLE_SIZE_COLUMNS],
        {
            "n_distinct": "count(*)",
            "test_name": f"""CASE
                WHEN n_baseline > {SMALL_BASELINE_ROWS} THEN IF(count(*) > {LOW_CARDINALITY_THRESHOLD}, 'wasserstein', 'jensen_shannon')
                WHEN count(*) > {LOW_CARDINALITY_THRESHOLD} THEN 'ks'
                WHEN count(*) > 2 THEN 'chi_square'
                ELSE 'z' END""",
            "gap": f"max({_SCALED_CDF_DIFF})",
            "chi_square": _CHI_SQUARE,
            "hits_baseline": "max_by(in_baseline, value)",
            "hits_current": "max_by(in_current, value)",
            "wasserstein": f"{WASSERSTEIN_DISTANCE} / {_BASELINE_SCALE}",
            "jensen_shannon": _JENSEN_SHANNON,
        },
    )
    statistic_expr = f"""CASE test_name
        WHEN 'ks' THEN gap / {_SIZE_PRODUCT}
        WHEN 'chi_square' THEN chi_square
        WHEN 'z' THEN {_Z_STATISTIC}
        WHEN 'wasserstein' THEN wasserstein
        ELSE jensen_shannon END"""
    p_value_expr = f"""CASE test_name
        WHEN 'ks' THEN ks_tail
        WHEN 'chi_square' THEN {chi_square_p_value("statistic", "n_distinct - 1")}
        WHEN 'z' THEN {normal_two_sided_p_value("statistic")} END"""
    results_df = (
        stats_df.selectExpr("*", f"{statistic_expr} AS statistic")
        .withColumn(
            "ks_tail",
            ks_tail(
                *SAMPLE_SIZE_COLUMNS,
                "IF(test_name = 'ks', gap, NULL)",
                max_sample_sizes,
            ),
        )
        .selectExpr(
            *keys,
            *SAMPLE_SIZE_COLUMNS,
            "n_distinct",
            "test_name",
            "statistic",
            f"{p_value_expr} AS p_value",
        )
    )
    has_drifted = (
        f"coalesce({_IS_SIGNIFICANT}, statistic >= {literal(DISTANCE_THRESHOLD)})"
    )
    return results_df.selectExpr(
        "*", "coalesce(p_value, statistic) AS drift_score", f"{has_drifted} AS drifted"
    )


def detect_dataset_drift(column_drift: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag dataset drift for each key where at least half of the columns have drifted."""
    counts = aggregate_by(
        column_drift,
        keys,
        {"n_columns": "int(count(*))", "n_drifted": "int(count_if(drifted))"},
    )
    return counts.filter("n_columns > 0").selectExpr(
        "*",
        "n_drifted / n_columns AS drift_share",
        f"n_drifted / n_columns >= {literal(DATASET_DRIFT_SHARE)} AS dataset_drifted",
    )
