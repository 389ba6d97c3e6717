"""Command-line entry point for scheduled jobs. A failed job raises, so the process exits with a non-zero status."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from tidecast.functions.clock import COLLECTOR_TIMEZONE, start_of_day, utc_date
from tidecast.functions.periods import DateRange, SplitCalendar, get_refresh_range
from tidecast.functions.sql import literal
from tidecast.models.settings import (
    FAMILY_OPTIONS,
    VALIDATION_METHODS,
    BaggingConfig,
    TuningConfig,
)
from tidecast.operators import evaluation, feature_sets, features
from tidecast.plans import (
    champions,
    collect,
    cycle,
    history,
    nightly,
    notify,
    records,
    refresh,
    selection,
    series_training,
    snapshot_load,
    training,
)
from tidecast.schemas import DAY_KEY, SERIES_COL
from tidecast.session import build_session
from tidecast.sources import catalog
from tidecast.sources.inputs import InputReader
from tidecast.sources.listing import SETTLE_SECONDS
from tidecast.sources.table import TableSpec, Warehouse
from tidecast.streaming.alert_events import start_alert_events_stream
from tidecast.streaming.alerts import start_alerts_stream
from tidecast.streaming.prices import start_bars_stream
from tidecast.streaming.snapshots import (
    first_open_day,
    start_closed_days_stream,
    start_daily_means_stream,
    start_gauges_stream,
    start_polls_stream,
)

STREAM_SOURCES = {
    "gauges": "snapshot_files",
    "means": "snapshot_files",
    "polls": "api_responses",
    "bars": "price_bars",
    "alerts": "metric_samples",
    "events": "metric_samples",
}


class Jobs:
    """CLI subcommands, one per public method. If a method returns a DataFrame, its first rows are printed."""

    def __init__(self, options: argparse.Namespace):
        spark = build_session()
        self.options = options
        self.inputs = InputReader(spark, options.inputs)
        self.warehouse = Warehouse(
            spark, options.warehouse, options.fine_partitions, options.buckets
        )

    def _today(self) -> date:
        return self.options.as_of or datetime.now(ZoneInfo(COLLECTOR_TIMEZONE)).date()

    def _now(self) -> datetime:
        return (
            start_of_day(self.options.as_of)
            if self.options.as_of
            else datetime.now(UTC)
        )

    def _daily_tables(self, date_range: DateRange) -> tuple[DataFrame, DataFrame]:
        refresh.import_history(
            self.inputs, self.warehouse, [catalog.PRICES, catalog.MACRO]
        )
        return refresh.stored_prices_and_macro(self.warehouse, date_range)

    def _feature_sets(self, config: training.Training, per_series: bool) -> DataFrame:
        sets_df = records.load_current_feature_sets(
            self.inputs, self.warehouse, config.as_of
        )
        selected_df = (
            sets_df.filter(f"{SERIES_COL} IS NOT NULL")
            if per_series
            else feature_sets.select_pooled_sets(sets_df)
        )
        return feature_sets.validate_target(selected_df, config.target)

    def _training(self) -> training.Training:
        args = self.options
        families = tuple(args.families)
        tree_counts = tuple(args.tree_counts)
        tuning = TuningConfig(
            families,
            args.trials,
            args.wave_size,
            args.validation,
            args.folds,
            tree_counts,
        )
        bagging = BaggingConfig(args.members, args.sample_share)
        return training.Training(
            self._today(),
            args.target,
            args.train_years,
            args.test_months,
            tuning,
            bagging,
        )

    def collect(self) -> None:
        """Store each poll's API responses as a numbered JSON snapshot."""
        collect.collect_snapshots(
            self.warehouse,
            self.inputs.api_responses(),
            self.inputs.read("snapshot_files"),
        )

    def ingest(self) -> DataFrame:
        """Run the nightly ingestion: collect new polls, load new files for completed days and update those days."""
        return nightly.ingest(self.inputs, self.warehouse, self._today())

    def refresh(self) -> DataFrame:
        """Update the market, price and macro tables from the raw feeds."""
        if self.options.rescan:
            snapshot_load.forget_marks(self.warehouse)
        return refresh.refresh_all(
            self.inputs,
            self.warehouse,
            self._today(),
            self.options.start,
            self.options.end,
        )

    def select(self) -> DataFrame:
        """Run two-stage feature selection and store the feature set."""
        args = self.options
        config = selection.Selection(
            self._today(),
            args.target,
            args.train_years,
            args.test_months,
            args.train_only,
        )
        job = selection.select_for_each if args.per_series else selection.select_for_all
        return job(self.warehouse, *self._daily_tables(config.calendar.scan), config)

    def tune(self) -> DataFrame:
        """Tune the pooled model's hyperparameters, resuming from any stored trials."""
        config = self._training()
        monthly_df = config.months(*self._daily_tables(config.calendar.scan))
        training.tune_for_all(
            self.warehouse,
            monthly_df,
            self._feature_sets(config, per_series=False),
            config,
        )
        return (
            records.JobRun(self.warehouse, "tune", config.as_of)
            .read(catalog.TRIALS)
            .orderBy("score", "trial")
        )

    def train(self) -> DataFrame:
        """Tune, train, evaluate and publish a bagged model, then forecast next month."""
        config = self._training()
        per_series = self.options.per_series
        sets_df = self._feature_sets(config, per_series)
        monthly_df = config.months(*self._daily_tables(config.calendar.scan))
        job = series_training.train_each if per_series else training.train_for_all
        return job(self.warehouse, monthly_df, sets_df, config).filter(
            "split_name = 'forecast'"
        )

    def renew(self) -> DataFrame:
        """Select a pooled feature set across all series, then train on exactly that set and forecast."""
        config = self._training()
        predictions_df = cycle.select_and_train(
            self.warehouse, *self._daily_tables(config.calendar.scan), config
        )
        return predictions_df.filter("split_name = 'forecast'")

    def refit(self) -> DataFrame:
        """Refit each series with the best hyperparameters from its latest stored or logged tuning run, and forecast."""
        config = training.Training(self._today())
        best_df = history.stored_winners(self.warehouse, config.as_of)
        if self.inputs.has("training_runs"):
            runs_df = self.inputs.read("training_runs").filter(
                f"{utc_date('started_at')} <= {literal(config.as_of)}"
            )
            logged_df = evaluation.select_best_trials(
                evaluation.score_trials(self.inputs.read("run_predictions")), runs_df
            )
            best_df = best_df.unionByName(
                logged_df.join(best_df, SERIES_COL, "anti").select(best_df.columns)
            )
        sets_df = self._feature_sets(config, per_series=True)
        monthly_df = config.months(*self._daily_tables(config.calendar.scan))
        predictions_df = series_training.refit_each(
            self.warehouse, monthly_df, sets_df, best_df, config
        )
        return predictions_df.filter("split_name = 'forecast'")

    def crown(self) -> DataFrame:
        """Compare each series' latest model with its previous one, and forecast with the better model."""
        args = self.options
        config = training.Training(
            self._today(), args.target, args.train_years, args.test_months
        )
        champions.crown(
            self.warehouse,
            config.months(*self._daily_tables(config.calendar.scan)),
            config,
        )
        return records.JobRun(self.warehouse, "crown", config.as_of).read(
            catalog.CHAMPIONS
        )

    def review(self) -> DataFrame:
        """Backfill per-series training for any missed dates, then compare all stored forecasts with actuals."""
        config = self._training()
        missed_dates = self.options.missed
        earliest_config = replace(config, as_of=min([config.as_of, *missed_dates]))
        date_range = DateRange(
            earliest_config.calendar.scan.start, config.calendar.scan.end
        )
        daily_dfs = self._daily_tables(date_range)
        history.catch_up(self.inputs, self.warehouse, *daily_dfs, config, missed_dates)
        return history.stored_track_record(
            self.warehouse, features.build_monthly_base(*daily_dfs, date_range)
        )

    def predict(self) -> DataFrame:
        """Score every complete month with the stored model, and write the predictions to a new directory."""
        calendar = SplitCalendar.as_of(self._today())
        monthly_df = features.build_monthly_features(
            *self._daily_tables(calendar.scan), calendar.scan
        )
        if self.options.per_series:
            scored_df = series_training.score_with_stored(
                self.warehouse, monthly_df, self._today()
            )
        else:
            scored_df = training.load_model(self.warehouse, self._today()).predict(
                monthly_df
            )
        training.with_prediction_month(
            scored_df.select(*DAY_KEY, "y_pred")
        ).write.parquet(self.options.output)
        return self.warehouse.spark.read.parquet(self.options.output)

    def cycle(self) -> DataFrame:
        """Refresh the daily tables, then train on them and forecast."""
        config = self._training()
        per_series = self.options.per_series
        job = (
            cycle.refresh_and_forecast_each
            if per_series
            else cycle.refresh_and_forecast
        )
        return job(
            self.inputs, self.warehouse, self._feature_sets(config, per_series), config
        )

    def notify(self) -> None:
        """Evaluate the alert rules on published and scraped gauges, and add due notifications to the outbox."""
        samples_df = notify.read_published_samples(self.warehouse)
        if self.inputs.has("metric_samples"):
            samples_df = samples_df.unionByName(
                self.inputs.read("metric_samples"), allowMissingColumns=True
            )
        notify.enqueue_due_notifications(
            self.warehouse, samples_df, self.inputs.read("alert_rules"), self._now()
        )

    def retired(self) -> None:
        """Print the directories no longer referenced by any table, for a retention job to delete."""
        for spec in vars(catalog).values():
            if isinstance(spec, TableSpec):
                for directory in self.warehouse[spec].retired_folders():
                    print(directory)

    def stream(self) -> None:
        """Run a streaming query that keeps a table up to date."""
        args = self.options
        warehouse = self.warehouse
        interval = self.options.every
        read_stream = partial(
            self.inputs.stream,
            STREAM_SOURCES[args.name],
            args.files_per_batch,
            args.settle_seconds,
        )
        source_df = read_stream()
        match self.options.name:
            case "gauges":
                query = start_gauges_stream(
                    warehouse, source_df, interval, self.options.state_partitions
                )
            case "means" if args.close_after:
                closed_days_query = start_closed_days_stream(
                    warehouse, read_stream(), interval, args.close_after
                )
                if not interval:
                    closed_days_query.awaitTermination()
                query = start_daily_means_stream(
                    warehouse, source_df, partial(first_open_day, warehouse), interval
                )
                if interval:
                    warehouse.spark.streams.awaitAnyTermination()
            case "means":
                query = start_daily_means_stream(
                    warehouse, source_df, self._today, interval
                )
            case "polls":
                query = start_polls_stream(warehouse, source_df, interval)
            case "bars":
                fine_partitions = (
                    warehouse.fine_partitions or get_refresh_range(self._today()).start
                )
                warehouse = Warehouse(
                    warehouse.spark, warehouse.path, fine_partitions, warehouse.buckets
                )
                refresh.import_history(self.inputs, warehouse, [catalog.PRICES])
                query = start_bars_stream(warehouse, source_df, interval)
            case "events":
                rules_df = self.inputs.read("alert_rules")
                query = start_alert_events_stream(
                    warehouse,
                    source_df,
                    rules_df,
                    interval,
                    state_partitions=args.state_partitions,
                )
            case _:
                query = start_alerts_stream(
                    warehouse,
                    source_df,
                    self.inputs.read("alert_rules"),
                    self._now,
                    interval,
                )
        query.awaitTermination()


def _add_split_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--target", default=features.TARGET, help="the monthly measure to forecast"
    )
    parser.add_argument(
        "--train-years", type=int, default=training.Training.train_years
    )
    parser.add_argument(
        "--test-months", type=int, default=training.Training.test_months
    )


def _add_budget_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--families", nargs="+", choices=FAMILY_OPTIONS, default=TuningConfig.families
    )
    parser.add_argument("--trials", type=int, default=TuningConfig.trials)
    parser.add_argument(
        "--wave-size",
        type=int,
        default=TuningConfig.wave_size,
        help="trials between updates of the search",
    )
    parser.add_argument(
        "--validation", choices=VALIDATION_METHODS, default=TuningConfig.validation
    )
    parser.add_argument(
        "--folds",
        type=int,
        default=TuningConfig.folds,
        help="the number of expanding folds",
    )
    parser.add_argument(
        "--tree-counts",
        nargs="+",
        type=int,
        default=(),
        help="search these instead of the usual",
    )
    parser.add_argument(
        "--members",
        type=int,
        default=training.Training.bagging.members,
        help="models in the bag",
    )
    parser.add_argument(
        "--sample-share",
        type=float,
        default=BaggingConfig.fraction,
        help="size of each bootstrap sample",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidecast",
        description="Market data, monthly forecasts and model monitoring.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    commands = {}
    for name in (name for name in vars(Jobs) if not name.startswith("_")):
        command = commands[name] = subparsers.add_parser(
            name, help=getattr(Jobs, name).__doc__
        )
        command.add_argument(
            "--inputs", required=True, help="the folder of input tables"
        )
        command.add_argument(
            "--warehouse", required=True, help="the folder of stored tables"
        )
        command.add_argument(
            "--as-of",
            type=date.fromisoformat,
            help="the day to run for; today if omitted",
        )
        command.add_argument(
            "--fine-partitions",
            action="store_true",
            help="cut new tables finer, for large data",
        )
        command.add_argument(
            "--buckets",
            type=int,
            default=0,
            help="hash new daily tables into this many buckets",
        )

    for flag in ("--start", "--end"):
        commands["refresh"].add_argument(
            flag, type=date.fromisoformat, help="give both bounds to reload that range"
        )
    commands["refresh"].add_argument(
        "--rescan", action="store_true", help="look for new files of any landing time"
    )
    for name in ("select", "tune", "train", "renew", "crown", "review", "cycle"):
        _add_split_options(commands[name])
    for name in ("tune", "train", "renew", "review", "cycle"):
        _add_budget_options(commands[name])
    for name in ("select", "train", "predict", "cycle"):
        commands[name].add_argument(
            "--per-series", action="store_true", help="treat every series on its own"
        )
    commands["select"].add_argument(
        "--train-only",
        action="store_true",
        help="keep the test months out of selection",
    )
    commands["predict"].add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    commands["stream"].add_argument("name", choices=STREAM_SOURCES)
    commands["stream"].add_argument(
        "--every", help="keep running at this interval, such as '30 minutes'"
    )
    commands["stream"].add_argument("--files-per-batch", type=int)
    commands["stream"].add_argument(
        "--state-partitions", type=int, help="of gauges or events; set at first start"
    )
    commands["stream"].add_argument(
        "--close-after",
        help="close the means' days by event time, such as '10 minutes'",
    )
    commands["stream"].add_argument(
        "--settle-seconds",
        type=float,
        default=SETTLE_SECONDS,
        help="the longest upload",
    )
    commands["review"].add_argument(
        "--missed",
        nargs="+",
        type=date.fromisoformat,
        default=(),
        help="days to make up",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidecast").setLevel(logging.INFO)
    result_df = getattr(Jobs(args), args.command)()
    if result_df is not None:
        result_df.show(truncate=False)
    logging.getLogger(__name__).info("%s succeeded", args.command)
