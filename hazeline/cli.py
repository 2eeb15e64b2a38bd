"""The command line: one sub-command per job. Run ``python -m hazeline --help`` for the options."""

from __future__ import annotations

import logging
import pkgutil
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.models.pooled.mars import Mars
from hazeline.models.pooled.mlp import Mlp
from hazeline.models.pooled.ridge import Ridge
from hazeline.models.pooled.svr import Svr
from hazeline.models.series.families import arima, varma
from hazeline.operators.diagnostics import SCATTER_ROWS, ZOOM_ROWS
from hazeline.operators.features import WEATHER_FEATURES, FeatureSpec
from hazeline.operators.periods import LOOKBACK_DAYS, WEATHER_CHUNK_DAYS
from hazeline.operators.readings import (
    DEFAULT_ZONE,
    build_hourly_table,
    with_default_zone,
)
from hazeline.operators.scores import BASELINE, TIE_BREAK_ORDER
from hazeline.operators.split import SplitRatios
from hazeline.plans import backfill, datasets, diagnostics, ingest, serving, training
from hazeline.plans.catalog import ModelCatalog
from hazeline.plans.monthly_dataset import MonthlyDataset
from hazeline.plans.series_states import SeriesStateStore
from hazeline.schemas import (
    AIR,
    FEEDS,
    HORIZONS,
    REQUESTS_SCHEMA,
    RESPONSES_SCHEMA,
    WEATHER,
    Feed,
)
from hazeline.sources.exchange import save_json
from hazeline.sources.feed_source import FeedSource
from hazeline.sources.feeds import (
    Supplier,
    fetched_responses,
    responses_by_location,
    saved_responses,
)
from hazeline.sources.monthly_store import MonthlyStore
from hazeline.sources.run_store import RunStore
from hazeline.sources.tables import Tables
from hazeline.streaming.arrivals import BATCH_BYTES, read_inbox_stream
from hazeline.streaming.features import Pm25Features
from hazeline.streaming.forecasts import LatestForecasts
from hazeline.streaming.ingest import ingest_responses
from hazeline.streaming.pairing import pair_feeds
from hazeline.streaming.polling import FeedPoller
from hazeline.streaming.schedule import POLL_INTERVAL, ScheduledIngest

_PATHS = {
    "tables": "folder of input tables",
    "store": "root of the monthly stores",
    "run": "folder of a training run",
    "output": "folder to write to",
    "states": "folder that keeps where each ARIMA and VARMA model stands",
    "inbox": "folder in which new Parquet files appear, in one sub-folder per feed",
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName(f"hazeline {options.command}")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", True)
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .getOrCreate()
    )
    options.job(spark, options)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Fetch both feeds and add the new hours to the monthly stores."""
    tables = Tables(spark, options.tables)
    requests = _build_requests(tables, options)
    supplier = _supplier(tables, options)
    days = (options.lookback_days, options.chunk_days)
    report = ingest.run_ingest(requests, supplier, options.store, *days)
    report.requests.groupBy("status").count().show()
    report.months_written.orderBy("feed", "month_tag").show()


def _fetch(spark: SparkSession, options: Namespace) -> None:
    """Call the feeds for a range of dates, and add their raw responses to an archive or inbox."""
    locations = f"{options.tables.rstrip('/')}/locations.parquet"
    source = FeedSource(options.fetch, locations, options.connections)
    responses = source.read(spark, options.start_date, options.end_date, options.where)
    responses.write.mode("append").parquet(options.output)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the months that dated requests touch, and recompute the dataset around them."""
    tables = Tables(spark, options.tables)
    requests = _build_requests(tables, options)
    paths = (options.store, options.output)
    if options.from_readings:
        backfill.backfill_from_readings(requests, *map(tables.readings, FEEDS), *paths)
    else:
        outcome = backfill.backfill_from_feeds(
            requests, _supplier(tables, options), *paths
        )
        outcome.failed_calls.groupBy("feed", "reason").count().show()
    if options.states:
        SeriesStateStore(spark, options.states).forget(
            backfill.backfilled_months(requests)
        )


def _poll(spark: SparkSession, options: Namespace) -> None:
    """Keep calling both feeds, for all locations or for each request that appears in an inbox."""
    tables = Tables(spark, options.tables)
    every = None if options.once else options.every
    days = (options.lookback_days, options.chunk_days)
    service = ScheduledIngest(spark, options.store, _supplier(tables, options), *days)
    if options.inbox:
        query = service.follow(
            read_inbox_stream(spark, f"{options.inbox}/requests", REQUESTS_SCHEMA),
            every,
        )
    else:
        query = service.poll(tables["locations"], every)
    query.awaitTermination()


def _dataset(spark: SparkSession, options: Namespace) -> None:
    """Write the full and the train-ready hourly dataset; from stores, only what has changed."""
    if options.raw_csv:
        datasets.build_dataset_from_csv(spark, options.raw_csv, options.output)
    elif options.store:
        MonthlyDataset(spark, options.output).refresh(options.store)
    else:
        datasets.build_dataset(
            *map(Tables(spark, options.tables).readings, FEEDS), options.output
        )


def _train(spark: SparkSession, options: Namespace) -> None:
    """Backtest the model families and store their models, scores and winners."""
    tables = Tables(spark, options.tables)
    if options.histories:
        hourly = datasets.load_training_csv(
            spark, options.histories, f"{options.run}/report"
        )
    elif options.dataset:
        hourly = datasets.read_dataset(spark, f"{options.dataset}/train_ready")
    else:
        hourly = build_hourly_table(*_readings(spark, options))
    # Each history names its own weather columns; other inputs are alike for all locations.
    weather = (
        WEATHER_FEATURES
        if options.histories
        else FeatureSpec.available_in(hourly).weather
    )
    families = [arima(*options.arima_max), varma(*options.varma_max)]
    if weather:
        families.append(varma(*options.varma_max, weather))
    network = Mlp(max_epochs=options.mlp_max_epochs, tolerance=options.mlp_tolerance)
    estimators = (network, Svr(), Mars(), Ridge())
    settings = training.TrainingSettings(
        horizons=tuple(options.horizons),
        ratios=SplitRatios(*options.ratios),
        features=FeatureSpec(weather if options.weather else (), options.time_features),
        baseline=BASELINE in options.models,
        series_families=[
            family for family in families if family.name in options.models
        ],
        estimators=[
            estimator for estimator in estimators if estimator.name in options.models
        ],
        row_limits={Svr.name: options.svr_row_limit},
        default_zone=options.time_zone,
        strict=options.strict,
    )
    store = RunStore(spark, options.run)
    board = training.run_training(hourly, tables["locations"], store, settings)
    board.filter("is_winner").groupBy("horizon", "model_name").count().orderBy(
        "horizon"
    ).show()


def _diagnose(spark: SparkSession, options: Namespace) -> None:
    """Write the tables behind the evaluation figures of a training run."""
    sizes = {"zoom_rows": options.zoom_rows, "scatter_rows": options.scatter_rows}
    summary = diagnostics.diagnose_run(
        RunStore(spark, options.run), options.output, **sizes
    )
    summary.groupBy("status").count().show()


def _serve(spark: SparkSession, options: Namespace) -> None:
    """Answer the forecast requests with one JSON document each."""
    tables = Tables(spark, options.tables)
    fetches = options.hours != "stored"
    requests = tables["forecast_requests"]
    catalog = _load_catalog(spark, options, pooled_only=fetches)
    locations = with_default_zone(tables["locations"], requests, catalog.default_zone)
    readings = None if options.hours == "fetched" else _readings(spark, options)
    common = (locations, catalog, options.output)
    if fetches:
        supplier = _supplier(tables, options, responses_by_location)
        answers = serving.fetch_and_serve(requests, supplier, *common, readings)
    else:
        source = options.store and MonthlyStore.of_feed(spark, options.store, AIR)
        states = SeriesStateStore(
            spark, options.states or f"{options.output}/series", source
        )
        answers = serving.run_serving(requests, *readings, *common, states)
    serving.publish_documents(
        answers, locations, tables["aqi_categories"], options.output
    )


def _models(spark: SparkSession, options: Namespace) -> None:
    """List the recorded scores, and which model serves each location and horizon."""
    if options.run:
        scores = RunStore(spark, options.run).scores()
    else:
        scores = Tables(spark, options.tables)["model_scores"]
    board = _load_catalog(spark, options).listing(scores)
    if options.output:
        board = save_json(board, f"{options.output}/models")
    if options.location is None:
        totals = (
            "count(*) AS scored",
            "count_if(is_serving) AS serving",
            "avg(rmse) AS mean_rmse",
        )
        shown = board.groupBy("horizon", "model_name").agg(*map(F.expr, totals))
    else:
        shown = board.filter(F.col("location_id") == options.location)
    shown.drop("prediction_path", "notes").orderBy("horizon", "model_name").show(100)


def _forecast(spark: SparkSession, options: Namespace) -> None:
    """Forecast each location's latest complete hour with its winners, of any family."""
    hourly = build_hourly_table(*_readings(spark, options))
    locations = Tables(spark, options.tables)["locations"]
    forecasts = serving.forecast_with_winners(
        RunStore(spark, options.run), hourly, locations
    )
    save_json(forecasts, f"{options.output}/forecasts")


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the files that arrive in an inbox."""
    root, every = options.store, options.every

    def files(folder: str, schema: str) -> DataFrame:
        return read_inbox_stream(
            spark, f"{options.inbox}/{folder}", schema, options.batch_bytes
        )

    def readings(feed: Feed) -> DataFrame:
        return files(feed.name, feed.readings_schema)

    match options.kind:
        case "responses":
            query = ingest_responses(files("responses", RESPONSES_SCHEMA), root, every)
        case "polls":
            poller = FeedPoller(spark, root, options.lookback_days)
            query = poller.start(readings(AIR), readings(WEATHER), every)
        case "pairs":
            query = pair_feeds(
                readings(AIR), readings(WEATHER), root, every, options.lookback_days
            )
        case "features":
            query = Pm25Features(spark, root).start(readings(AIR), every)
        case "forecasts":
            locations = Tables(spark, options.tables)["locations"]
            table = LatestForecasts(
                root, locations, _load_catalog(spark, options, pooled_only=True)
            )
            query = table.start(readings(AIR), readings(WEATHER), every)
    query.awaitTermination()


def _build_requests(tables: Tables, options: Namespace) -> DataFrame:
    if options.queued:
        return tables["ingest_requests"]
    return ingest.requests_for(
        tables["locations"], options.start_date, options.end_date
    )


def _supplier(
    tables: Tables, options: Namespace, replay: Callable = saved_responses
) -> Supplier:
    if options.fetch is None:
        return replay(tables["feed_responses"])
    return fetched_responses(options.fetch, tables["locations"], options.connections)


def _readings(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    if options.store:
        return datasets.stored_readings(spark, options.store)
    return [Tables(spark, options.tables).readings(feed) for feed in FEEDS]


def _load_catalog(
    spark: SparkSession, options: Namespace, pooled_only: bool = False
) -> ModelCatalog:
    if options.run:
        return ModelCatalog.load(RunStore(spark, options.run), pooled_only)
    tables = Tables(spark, options.tables)
    own = (
        tables["series_models"]
        if "series_models" in tables and not pooled_only
        else None
    )
    return ModelCatalog.from_scores(
        tables["model_scores"], tables["stored_models"], None, own
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("hazeline", description="Hourly air-quality jobs on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        job: Callable, *required: str, optional: Sequence[str] = ()
    ) -> ArgumentParser:
        sub = commands.add_parser(
            job.__name__[1:], help=job.__doc__, description=job.__doc__
        )
        sub.set_defaults(job=job)
        for path in (*required, *optional):
            sub.add_argument(f"--{path}", required=path in required, help=_PATHS[path])
        return sub

    ingesting = command(_ingest, "tables", "store")
    polling = command(_poll, "tables", "store", optional=["inbox"])
    polling.add_argument("--every", default=POLL_INTERVAL, help="time between two runs")
    polling.add_argument(
        "--once", action="store_true", help="stop after what is due now"
    )
    for option in (ingesting.add_argument, polling.add_argument):
        option("--lookback-days", type=int, default=LOOKBACK_DAYS, help="if no dates")
        option("--chunk-days", type=int, default=WEATHER_CHUNK_DAYS, help="per call")
    reloading = command(_backfill, "tables", "store", "output", optional=["states"])
    reloading.add_argument(
        "--from-readings", action="store_true", help="instead of the feeds"
    )
    for fetching in (ingesting, reloading):
        option = fetching.add_argument
        option(
            "--start-date",
            type=date.fromisoformat,
            help="first day, for every location",
        )
        option("--end-date", type=date.fromisoformat, help="last day, inclusive")
        option(
            "--queued",
            action="store_true",
            help="run the table ingest_requests instead",
        )

    option = command(_fetch, "tables", "output").add_argument
    option(
        "--fetch",
        type=pkgutil.resolve_name,
        required=True,
        help="module:function to call",
    )
    option("--start-date", type=date.fromisoformat, required=True, help="first day")
    option(
        "--end-date", type=date.fromisoformat, required=True, help="last day, inclusive"
    )
    option(
        "--where",
        default="true",
        help="SQL condition on location_id, feed and the dates",
    )
    option("--connections", type=int, default=8, help="calls made at the same time")

    option = (
        command(_dataset, "output")
        .add_mutually_exclusive_group(required=True)
        .add_argument
    )
    option("--tables", help="from the fetched rows in this folder of tables")
    option("--store", help="from the monthly stores under this root")
    option(
        "--raw-csv",
        help="from one folder of monthly CSV files per feed under this path",
    )

    option = command(_train, "tables", "run", optional=["store"]).add_argument
    usual = [BASELINE, *TIE_BREAK_ORDER]
    option("--dataset", help="train on the train-ready table of this dataset folder")
    option("--histories", help="train on this folder of CSV histories")
    option("--horizons", type=int, nargs="+", default=HORIZONS, help="hours ahead")
    option(
        "--ratios",
        type=float,
        nargs=3,
        default=(),
        metavar=("TRAIN", "VALIDATION", "TEST"),
    )
    option("--models", nargs="+", choices=[*usual, "VARMAX", Ridge.name], default=usual)
    option(
        "--weather", action=BooleanOptionalAction, default=True, help="weather features"
    )
    option(
        "--time-features", action=BooleanOptionalAction, default=True, help="local time"
    )
    option("--arima-max", type=int, nargs=3, default=(3, 1, 3), metavar=("P", "D", "Q"))
    option("--varma-max", type=int, nargs=2, default=(2, 1), metavar=("P", "Q"))
    option("--time-zone", default=DEFAULT_ZONE, help="of locations that name none")
    option(
        "--strict",
        action="store_true",
        help="fail on a history that is too short to split",
    )
    option(
        "--svr-row-limit",
        type=int,
        default=0,
        help="recent rows per location; 0 for all",
    )
    option("--mlp-max-epochs", type=int, default=Mlp.max_epochs)
    option(
        "--mlp-tolerance",
        type=float,
        default=Mlp.tolerance,
        help="least gain that counts",
    )

    option = command(_diagnose, "run", "output").add_argument
    option("--zoom-rows", type=int, default=ZOOM_ROWS)
    option("--scatter-rows", type=int, default=SCATTER_ROWS)

    answering = command(_serve, "tables", "output", optional=["store", "run", "states"])
    sources = ["stored", "fetched", "both"]
    answering.add_argument(
        "--hours", choices=sources, default=sources[0], help="to forecast from"
    )
    for calling in (ingesting, polling, reloading, answering):
        option = calling.add_argument
        option(
            "--fetch",
            type=pkgutil.resolve_name,
            help="module:function that calls the feeds",
        )
        option("--connections", type=int, default=8, help="calls made at the same time")

    listing = command(_models, optional=["output"])
    listing.add_argument(
        "--location", type=int, help="show this location's rows, not a summary"
    )
    option = listing.add_mutually_exclusive_group(required=True).add_argument
    option("--run", help=_PATHS["run"])
    option("--tables", help=_PATHS["tables"])

    command(_forecast, "tables", "run", "output", optional=["store"])

    option = command(_stream, "inbox", "store", optional=["tables", "run"]).add_argument
    option("kind", choices=["responses", "polls", "pairs", "features", "forecasts"])
    option(
        "--lookback-days", type=int, default=LOOKBACK_DAYS, help="for polls and pairs"
    )
    option(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="most bytes of files in a batch",
    )
    option("--every", help='keep running at this interval, such as "5 minutes"')
    return parser
