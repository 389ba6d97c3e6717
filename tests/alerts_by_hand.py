"""Pure-Python reference implementations of alert evaluation and notifications, plus a random sample generator."""

import random
from collections import defaultdict
from datetime import timedelta
from math import isfinite
from statistics import fmean

from tests.support import NAN, at

RULES = [
    ("high", "m", ">", 0.5, 0, 60, 900, "warning", "Too high"),
    ("low_at_once", "m", "<", 0.5, 0, 0, 20_000, "warning", "Too low"),
    ("high_mean", "m", ">", 0.5, 600, 120, 5000, "critical", "High on average"),
    ("never", "m", ">=", 0.0, 0, 60, 900, "warning", "Unknown comparison"),
]


def generate_random_samples(seed, count=120):
    """Generate bursts and gaps on a coarse time grid, so timestamps often fall on window or hold boundaries."""
    rng, rows = random.Random(seed), []
    for series, feature in ((1, None), (1, "a"), (1, "b"), (2, None)):
        offset = 0
        for _ in range(count):
            offset += rng.choice([30, 30, 30, 60, 60, 120, 300, 600, 900, 960, 6000])
            value = rng.choice([0.1, 0.3, 0.5, 0.7, 0.7, 0.9, 0.9, NAN, None])
            rows.append(
                (
                    series,
                    "m",
                    feature,
                    at(offset),
                    value,
                    at(offset + rng.choice([0, 0, 5, 900, 3600, 3601])),
                )
            )
    return rows + rng.sample(rows, 20)


def compute_alert_episodes(samples, rules, now, superseded=None):
    """Yield ``(alert_name, series, feature, pending_at, fired_at, ended_at, fired_level)`` per started episode."""
    values_by_key = defaultdict(dict)
    for series, metric, feature, time, value, _ in samples:
        if value is not None and isfinite(value) and time <= now:
            for rule in rules:
                if rule[1] == metric:
                    values_by_key[rule, series, feature][time] = value

    for (
        (name, _, comparison, threshold, *durations, _, _),
        series,
        feature,
    ), values in values_by_key.items():
        window, hold, max_age = (timedelta(seconds=seconds) for seconds in durations)
        times, episodes = sorted(values), []
        for time, next_time in zip(times, [*times[1:], None]):
            window_values = [
                value
                for sampled_at, value in values.items()
                if time - window < sampled_at <= time
            ]
            level = round(fmean(window_values), 9) if window else values[time]
            if (
                comparison == ">"
                and level > threshold
                or comparison == "<"
                and level < threshold
            ):
                if not episodes or episodes[-1][-1][1] != time:
                    episodes.append([])
                end_candidates = (
                    time + max_age,
                    next_time,
                    (superseded or {}).get((series, time)),
                )
                episodes[-1].append((time, min(filter(None, end_candidates)), level))
        for episode in episodes:
            start, end = episode[0][0], episode[-1][1]
            levels = [
                level
                for since, until, level in episode
                if since <= start + hold < until and start + hold <= now
            ]
            fired_at, level = (start + hold, levels[0]) if levels else (None, None)
            yield name, series, feature, start, fired_at, (
                end if end <= now else None
            ), level


def compute_notifications(fired_episodes, now, repeat_interval):
    """Yield ``(alert_name, series, incident_start, notice_at, kind, n_firing)`` for each notification.

    ``fired_episodes`` contains the rows from ``compute_alert_episodes`` that have fired.
    """
    incidents_by_key = defaultdict(list)
    for name, series, feature, _, start, end, _ in sorted(
        fired_episodes, key=lambda episode: episode[4]
    ):
        incidents = incidents_by_key[name, series]
        if not incidents or max(span[1] for span in incidents[-1]) < start:
            incidents.append([])
        incidents[-1].append((start, end or now + timedelta(days=1), feature))

    for key, incidents in incidents_by_key.items():
        for spans in incidents:
            start = spans[0][0]
            eval_time, prev_firing, last_notified_at = (
                start + timedelta(seconds=30),
                None,
                None,
            )
            while eval_time <= now and prev_firing != set():
                firing = {
                    feature
                    for since, until, feature in spans
                    if since <= eval_time < until
                }
                if prev_firing is None:
                    kind = "first" if firing else None
                elif firing != prev_firing:
                    kind = "changed" if firing else "resolved"
                else:
                    kind = (
                        "repeat"
                        if eval_time - last_notified_at >= repeat_interval
                        else None
                    )
                if kind:
                    last_notified_at = eval_time
                    yield *key, start, eval_time, kind, len(firing)
                eval_time, prev_firing = eval_time + timedelta(seconds=180), firing
