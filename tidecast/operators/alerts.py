"""Evaluate a table of alert rules against metric samples.

An alert key (``ALERT_KEY``) identifies one rule applied to one series and feature. A key can have any number of
samples, so they are only sorted within time buckets. Intermediate timestamps are epoch microseconds.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tidecast.functions.clock import MICROS_PER_SECOND
from tidecast.functions.numeric import is_finite
from tidecast.functions.sql import (
    ROWS_THROUGH_CURRENT,
    with_columns,
    literal,
    over,
    aggregate_by,
)
from tidecast.operators.running import sessionize_spans
from tidecast.schemas import SERIES_COL

ALERT_KEY = ("alert_name", SERIES_COL, "feature_name")
BLOCK_SECONDS = 3600
# Round means to this precision before comparing, so summation order cannot push one over its threshold.
LEVEL_DECIMALS = 9

_RULE_COLUMNS = ("comparison", "threshold", "window_s", "for_s", "max_age_s")


def seconds_to_micros(seconds: str | int) -> str:
    return f"({seconds} * {MICROS_PER_SECOND}L)"


def add_time_blocks(spans: DataFrame) -> DataFrame:
    # Keep block non-nullable, or Spark infers a filter for only one of its consumers and shuffles the spans twice.
    return spans.selectExpr(
        "*", f"coalesce(since div {seconds_to_micros(BLOCK_SECONDS)}, 0) AS block"
    )


def _is_breach(value_expr: str) -> str:
    return f"CASE comparison WHEN '<' THEN {value_expr} < threshold WHEN '>' THEN {value_expr} > threshold ELSE false END"


def _is_recent(cutoff: datetime) -> str:
    return f"unix_micros({literal(cutoff)}) - unix_micros(sampled_at) < {seconds_to_micros('max_age_s')}"


def filter_to_cutoff(samples: DataFrame, cutoff: datetime) -> DataFrame:
    return samples.filter(f"sampled_at <= {literal(cutoff)}")


def _filter_to_lookback(
    samples: DataFrame, rules: DataFrame, cutoff: datetime
) -> DataFrame:
    """Limit the scan to the longest lookback (max age plus averaging window) that any rule needs at ``cutoff``."""
    (lookback_seconds,) = rules.selectExpr(
        "greatest(max(bigint(max_age_s) + greatest(window_s, 0)), 0)"
    ).first()
    lower_bound = f"timestamp_micros(unix_micros({literal(cutoff)}) - {seconds_to_micros(lookback_seconds)})"
    return filter_to_cutoff(samples, cutoff).filter(f"sampled_at > {lower_bound}")


def _join_samples_to_rules(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Deduplicate the finite samples and join them to every rule for their metric.

    A sample ``expires`` at the rule's max age or at its optional ``superseded_at`` time, whichever is earlier.
    """
    superseded_cols = [name for name in samples.columns if name == "superseded_at"]
    finite_df = samples.filter(is_finite("metric_value"))
    deduped_df = finite_df.select(
        SERIES_COL,
        "metric",
        "feature_name",
        "sampled_at",
        "metric_value",
        *superseded_cols,
    ).distinct()
    max_age_expiry = f"unix_micros(sampled_at) + {seconds_to_micros('max_age_s')}"
    expiry_expr = (
        f"least({max_age_expiry}, unix_micros(superseded_at))"
        if superseded_cols
        else max_age_expiry
    )
    return deduped_df.join(rules, "metric").selectExpr(
        *ALERT_KEY,
        "sampled_at",
        "metric_value",
        f"{expiry_expr} AS expires",
        *_RULE_COLUMNS,
    )


def find_threshold_breaches(
    samples: DataFrame, rules: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the recent samples that breach a rule with no averaging window."""
    threshold_rules = rules.filter("window_s <= 0")
    joined_df = (
        _filter_to_lookback(samples, threshold_rules, cutoff)
        .filter(is_finite("metric_value"))
        .join(threshold_rules, "metric")
    )
    breaches = joined_df.filter(
        f"{_is_recent(cutoff)} AND {_is_breach('metric_value')}"
    )
    return breaches.select(
        *ALERT_KEY, "sampled_at", "metric_value", "severity"
    ).distinct()


def _compute_trailing_means(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the trailing count and mean per alert key at each sample of a windowed rule.

    Time is bucketed into slots of the window's length, so a window is a suffix of one slot plus a prefix of the next.
    Each sample is replicated into the next slot, and two running sums give the total. A range frame would require a
    literal window length, sort all samples of a key and recompute every window from scratch.
    """
    window_micros = seconds_to_micros("window_s")
    replicated_df = _join_samples_to_rules(
        samples, rules.filter("window_s > 0")
    ).selectExpr(
        "*",
        f"pmod(unix_micros(sampled_at), {window_micros}) AS phase",
        "explode(array(0, 1)) AS slots_ahead",
    )
    bucketed_df = replicated_df.selectExpr(
        "*",
        f"(unix_micros(sampled_at) - phase) div {window_micros} + slots_ahead AS slot",
    )
    prefix_window = over(
        ["slot", *ALERT_KEY], "phase, slots_ahead", ROWS_THROUGH_CURRENT
    )
    suffix_window = over(
        ["slot", *ALERT_KEY], "phase DESC, slots_ahead", ROWS_THROUGH_CURRENT
    )

    def trailing_sum(expr: str) -> str:
        return f"sum(IF(slots_ahead = 0, {expr}, 0)) {prefix_window} + sum(IF(slots_ahead = 1, {expr}, 0)) {suffix_window}"

    totals_df = bucketed_df.selectExpr(
        "*",
        f"{trailing_sum('1')} AS n_samples",
        f"{trailing_sum('metric_value')} AS window_sum",
    )
    return totals_df.filter("slots_ahead = 0").selectExpr(
        *ALERT_KEY,
        "sampled_at",
        "expires",
        *_RULE_COLUMNS,
        "n_samples",
        "window_sum / n_samples AS window_mean",
    )


def evaluate_window_rules(
    samples: DataFrame, rules: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return each recent sample of a windowed rule with its trailing mean and a ``breached`` flag."""
    lookback_df = _filter_to_lookback(samples, rules.filter("window_s > 0"), cutoff)
    recent_df = _compute_trailing_means(lookback_df, rules).filter(_is_recent(cutoff))
    is_breached = _is_breach(f"round(window_mean, {LEVEL_DECIMALS})")
    return recent_df.selectExpr(
        *ALERT_KEY,
        "sampled_at",
        "n_samples",
        "window_mean",
        f"{is_breached} AS breached",
    )


def compute_breach_spans(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the ``level`` and breach interval per alert key and sample, assuming no later sample arrives.

    A breach spans from the sample time (``since``) to its expiry (``until``). Other samples get a zero-length span.
    """
    threshold_df = with_columns(
        _join_samples_to_rules(samples, rules.filter("window_s <= 0")),
        {"level": "metric_value"},
    )
    windowed_df = with_columns(
        _compute_trailing_means(samples, rules),
        {"level": f"round(window_mean, {LEVEL_DECIMALS})"},
    )
    return threshold_df.unionByName(windowed_df, allowMissingColumns=True).selectExpr(
        *ALERT_KEY,
        "for_s",
        "level",
        "unix_micros(sampled_at) AS since",
        f"IF({_is_breach('level')}, expires, unix_micros(sampled_at)) AS until",
    )


def merge_spans_into_episodes(spans: DataFrame) -> DataFrame:
    """Sessionize breach spans into continuous episodes from ``pending_at`` to ``holds_until``.

    ``due_at`` is when an episode reaches the rule's hold time and can fire; ``due_level`` is its level at that time.
    """
    keyed_spans = spans.selectExpr(
        f"struct({', '.join(ALERT_KEY)}, for_s) AS track", "since", "until", "level"
    )
    due_expr = f"stretch_start + {seconds_to_micros('track.for_s')}"
    episodes = aggregate_by(
        sessionize_spans(add_time_blocks(keyed_spans), ["track"], superseding=True),
        ["track", "stretch_start"],
        {
            "stretch_end": "max_by(until, since)",
            "due_level": f"max_by(level, IF(since <= {due_expr}, since, NULL))",
        },
    )
    return episodes.filter("stretch_end > stretch_start").selectExpr(
        *(f"track.{name}" for name in ALERT_KEY),
        "timestamp_micros(stretch_start) AS pending_at",
        f"timestamp_micros({due_expr}) AS due_at",
        "timestamp_micros(stretch_end) AS holds_until",
        "due_level",
    )


def merge_spans_per_slot(spans: DataFrame) -> DataFrame:
    """Merge each alert key's spans into intervals, processing each one-hour slot independently.

    An interval runs from ``since`` to ``until`` and is ``due`` to fire after the hold time. The first and last
    intervals in a slot are flagged ``at_edge``, as they may merge with or end an interval from another slot.
    Zero-length intervals are dropped unless they are ``at_edge``.
    """
    slot_keys = ["block", *ALERT_KEY]
    start_marker = (
        f"IF(lag(until) {over(slot_keys, 'since')} >= since, NULL, since) AS opening"
    )
    sessionized_df = with_columns(
        add_time_blocks(spans).selectExpr("*", start_marker),
        {"start": f"max(opening) {over(slot_keys, 'since')}"},
    )
    intervals = aggregate_by(
        sessionized_df,
        [*slot_keys, "for_s", "start"],
        {"until": "max_by(until, since)"},
    )
    at_edge = f"start IN (min(start) {over(slot_keys)}, max(start) {over(slot_keys)}) AS at_edge"
    flagged_df = intervals.selectExpr(
        *ALERT_KEY,
        "start AS since",
        f"start + {seconds_to_micros('for_s')} AS due",
        "until",
        at_edge,
    )
    return flagged_df.filter("at_edge OR since < until")


def derive_state_changes(intervals: DataFrame) -> DataFrame:
    """Explode each breach interval into one row per ``alert_state`` transition, timestamped by ``changed_at``."""
    transition_map = "map('pending', since, 'firing', due, IF(due < until, 'resolved', 'cleared'), until)"
    changes = intervals.filter("since < until").selectExpr(
        "*", f"explode({transition_map}) AS (alert_state, moment)"
    )
    timestamp_exprs = {
        "pending_at": "timestamp_micros(since)",
        "changed_at": "timestamp_micros(moment)",
    }
    return with_columns(
        changes.filter("alert_state <> 'firing' OR due < until"), timestamp_exprs
    ).drop("moment")


def rebuild_alerts_from_changes(changes: DataFrame, now: datetime) -> DataFrame:
    """Reconstruct each alert's state as of ``now`` from a state change log."""
    state_aggs = {
        "fired_at": "max(IF(alert_state = 'firing', changed_at, NULL))",
        "ended_at": "max(IF(alert_state IN ('resolved', 'cleared'), changed_at, NULL))",
        "alert_state": "max_by(alert_state, (changed_at, alert_state <> 'pending'))",
    }
    return aggregate_by(
        changes.filter(f"changed_at <= {literal(now)}"),
        [*ALERT_KEY, "pending_at"],
        state_aggs,
    )


def add_alert_state(alerts: DataFrame, now: datetime) -> DataFrame:
    """Add each episode's state as of ``now``. Episodes that have not started get a null ``alert_state``."""
    has_fired = f"due_at < holds_until AND due_at <= {literal(now)}"
    has_ended = f"holds_until <= {literal(now)}"
    state_expr = f"""CASE
        WHEN {has_fired} THEN IF({has_ended}, 'resolved', 'firing')
        WHEN pending_at <= {literal(now)} THEN IF({has_ended}, 'cleared', 'pending') END"""
    timestamp_exprs = {
        "fired_at": f"IF({has_fired}, due_at, NULL)",
        "ended_at": f"IF({has_ended}, holds_until, NULL)",
    }
    return with_columns(alerts, timestamp_exprs | {"alert_state": state_expr})


def find_fired_episodes(
    samples: DataFrame, rules: DataFrame, cutoff: datetime
) -> DataFrame:
    """Replay the rules through ``cutoff`` and return when each fired alert became pending, fired and resolved."""
    episodes = add_alert_state(
        merge_spans_into_episodes(
            compute_breach_spans(filter_to_cutoff(samples, cutoff), rules)
        ),
        cutoff,
    )
    return episodes.filter("fired_at IS NOT NULL").selectExpr(
        *ALERT_KEY,
        "pending_at",
        "fired_at",
        "ended_at AS resolved_at",
        "due_level AS fired_level",
    )
