"""Version selected feature sets by date and build model inputs from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tidecast.functions.clock import utc_date
from tidecast.functions.sql import (
    column_list,
    literal,
    literal_list,
    quoted,
    aggregate_by,
)
from tidecast.operators.features import FEATURES, TARGET
from tidecast.operators.importance import select_top_features
from tidecast.operators.timeseries import get_latest_rows
from tidecast.schemas import DATE_COL, SERIES_COL

CONTENT_COLUMNS = ("x_cols", "y_col", "time_col")

_VERSION_FILE_PATTERN = (
    r"\Aselected_features_((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\.json\z"
)
_VERSION_DATE = (
    f"try_cast(regexp_extract(file_name, r'{_VERSION_FILE_PATTERN}', 1) AS date)"
)


def parse_version_dates(files: DataFrame) -> DataFrame:
    """Parse ``version_date`` from each file name, dropping files without a valid date."""
    return files.selectExpr(
        SERIES_COL, f"{_VERSION_DATE} AS version_date", *CONTENT_COLUMNS
    ).filter("version_date IS NOT NULL")


def find_series_without_version(files: DataFrame) -> DataFrame:
    version_counts = aggregate_by(
        files, [SERIES_COL], {"n_versions": f"count({_VERSION_DATE})"}
    )
    return version_counts.filter("n_versions = 0").select(SERIES_COL)


def get_latest_versions(versions: DataFrame, as_of: date = date.max) -> DataFrame:
    """Return each series' latest version on or before ``as_of``, with no fallback to an older one if it is empty."""
    eligible_versions = versions.filter(f"version_date <= {literal(as_of)}")
    return get_latest_rows(
        eligible_versions.select(SERIES_COL, "version_date", *CONTENT_COLUMNS),
        order=["version_date"],
    )


def select_pooled_sets(feature_sets: DataFrame) -> DataFrame:
    """Return the pooled feature set selected across all series, falling back to the per-series sets."""
    pooled_sets = feature_sets.filter(f"{SERIES_COL} IS NULL")
    return feature_sets if pooled_sets.isEmpty() else pooled_sets


def validate_target(feature_sets: DataFrame, target: str) -> DataFrame:
    """Return the feature sets unchanged, or raise ``ValueError`` if any was selected for a different target."""
    mismatch = feature_sets.filter(f"y_col <> {literal(target)}").first()
    if mismatch:
        raise ValueError(
            f"the feature set of {mismatch.version_date} was selected for {mismatch.y_col}, not for {target}"
        )
    return feature_sets


def collect_feature_sets(
    selected_df: DataFrame, keys: Sequence[str], target: str = TARGET
) -> DataFrame:
    """Collect each key's selected ``feature`` rows into a sorted array. Feature selection keeps the arrays small."""
    collected_df = aggregate_by(
        selected_df, keys, {"x_cols": "sort_array(collect_list(feature))"}
    )
    return collected_df.selectExpr(
        "*", f"{literal(target)} AS y_col", f"{literal(DATE_COL)} AS time_col"
    )


def get_daily_run_versions(runs: DataFrame) -> DataFrame:
    """Return one feature set version per series and day, taken from the finished run that started last."""
    finished_runs = runs.filter("ended_at IS NOT NULL")
    feature_sets = collect_feature_sets(
        select_top_features(finished_runs).filter("selected"), ["run_id"]
    )
    dated_runs = finished_runs.selectExpr(
        "run_id", SERIES_COL, "started_at", f"{utc_date('started_at')} AS version_date"
    )
    latest_per_day = get_latest_rows(
        dated_runs.join(feature_sets, "run_id"),
        [SERIES_COL, "version_date"],
        ["started_at", "run_id"],
    )
    return latest_per_day.drop("started_at")


def get_available_features(
    feature_sets: DataFrame, available: Sequence[str] = FEATURES
) -> DataFrame:
    """Intersect each series' feature set with ``available`` and return the distinct names as a ``features`` array."""
    features_expr = (
        f"array_intersect(array({literal_list(available)}), coalesce(x_cols, array()))"
    )
    return feature_sets.selectExpr(SERIES_COL, f"{features_expr} AS features")


def find_missing_features(
    feature_sets: DataFrame, available: Sequence[str] = FEATURES
) -> DataFrame:
    """Return one row per series and selected feature that is missing from the feature table."""
    return feature_sets.selectExpr(
        SERIES_COL,
        f"explode(array_except(x_cols, array({literal_list(available)}))) AS feature",
    )


def project_vectors(
    df: DataFrame,
    feature_sets: DataFrame,
    keep_cols: Sequence[str],
    available: Sequence[str] = FEATURES,
    set_id_cols: Sequence[str] = (),
) -> DataFrame:
    """Project each wide row to ``keep_cols``, its series' selected ``features`` and their ``feature_values``.

    Values are looked up by array index, so unused features are never exploded into rows. Features not in ``available``
    get a null value. A series can have multiple feature sets, distinguished by ``set_id_cols``.
    """
    indices_expr = f"transform(features, name -> int(array_position(array({literal_list(available)}), name)) - 1) AS places"
    indices_df = feature_sets.filter("size(features) > 0").selectExpr(
        SERIES_COL, *map(quoted, set_id_cols), "features", indices_expr
    )
    packed_df = df.selectExpr(
        *map(quoted, keep_cols), f"array({column_list(available)}) AS every_value"
    )
    values_expr = (
        "transform(places, place -> get(every_value, place)) AS feature_values"
    )
    return packed_df.join(indices_df, SERIES_COL).selectExpr(
        *map(quoted, [*keep_cols, *set_id_cols]), "features", values_expr
    )


def unpack_vectors(vectors: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode projected vectors into long format with ``feature`` and ``value`` columns."""
    return vectors.selectExpr(
        *map(quoted, keep_cols),
        "inline(arrays_zip(features, feature_values)) AS (feature, value)",
    )
