import pytest

from tests.support import collect_sorted_rows
from tidecast.cli import STREAM_SOURCES, main
from tidecast.sources import catalog


@pytest.fixture
def run(small_dir, warehouse):
    return lambda *args: main(
        [
            *args,
            "--inputs",
            small_dir,
            "--warehouse",
            warehouse.path,
            "--as-of",
            "2025-03-21",
        ]
    )


def test_jobs_run_end_to_end(spark, run, warehouse, tmp_path, capsys):
    run("select", "--per-series")
    run(
        "train",
        "--per-series",
        "--trials",
        "1",
        "--tree-counts",
        "3",
        "--members",
        "2",
        "--validation",
        "contiguous",
    )
    run("predict", "--per-series", "--output", str(tmp_path / "scores"))

    selected_features = collect_sorted_rows(
        warehouse[catalog.FEATURE_SETS].read(), "x_cols"
    )
    assert (
        collect_sorted_rows(
            warehouse[catalog.SERIES_MODELS].read().selectExpr("sort_array(features)")
        )
        == selected_features
    )
    [forecast] = collect_sorted_rows(
        warehouse[catalog.FORECASTS].read(), "prediction_month", "predicted_change"
    )
    assert forecast in collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "scores")), "prediction_month", "y_pred"
    )

    run("refit")
    tuned_params, refit_params = collect_sorted_rows(
        warehouse[catalog.SERIES_MODELS].read(), "params"
    )
    assert tuned_params == refit_params
    run("crown")
    assert warehouse[catalog.CHAMPIONS].read().count() == 1
    run("review")
    assert str(forecast[1]) in capsys.readouterr().out
    run("retired")
    assert f"{warehouse.path}/series_models/data/" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("words", "spec"),
    [
        (["collect"], catalog.COLLECTED_SNAPSHOTS),
        (["ingest", "--buckets", "2"], catalog.INGEST_LOG),
        (["tune", "--trials", "2", "--tree-counts", "1"], catalog.TRIAL_LEDGER),
        (["stream", "means", "--close-after", "1 hour"], catalog.SNAPSHOT_MEANS),
        (["refit"], catalog.SERIES_MODELS),
        (["notify"], catalog.OUTBOX),
        *zip(
            (["stream", name] for name in STREAM_SOURCES),
            (
                catalog.MARKET_GAUGES,
                catalog.SNAPSHOT_MEANS,
                catalog.POLL_SNAPSHOTS,
                catalog.SETTLED_BARS,
                catalog.ALERTS,
                catalog.ALERT_EVENTS,
            ),
            strict=True,
        ),
    ],
)
def test_command_populates_target_table(run, warehouse, words, spec):
    run(*words)
    assert not warehouse[spec].is_empty()


def test_invalid_usage_raises_errors(run, tmp_path):
    with pytest.raises(SystemExit):
        run("train", "--families", "svr")
    with pytest.raises(ValueError, match="after its end"):
        run("refresh", "--start", "2025-03-02", "--end", "2025-03-01")
    with pytest.raises(FileNotFoundError, match="no trained model"):
        run("predict", "--output", str(tmp_path / "scores"))
