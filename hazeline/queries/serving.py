"""Forecast serving queries and the dashboard views built on their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.aqi import aqi_class
from hazeline.models.series.resuming import SERIES_KEY, STATE
from hazeline.operators import advisories, live
from hazeline.operators.advisories import BAND, CATEGORY_TEXTS, with_category
from hazeline.operators.fresh_hours import FETCHED_FLAG_COLUMNS
from hazeline.operators.live import DISPLAY_PLACES, LIVE_COLUMNS, REQUEST_KEY
from hazeline.operators.scores import HEADLINE_METRICS
from hazeline.plans.catalog import ModelCatalog
from hazeline.plans.series_states import SeriesStateStore
from hazeline.plans.serving import (
    Answers,
    fetch_and_serve,
    publish_documents,
    recent_frame,
    requested_hours,
    run_serving,
)
from hazeline.schemas import AIR, FEEDS, HOUR_KEY, MODEL_KEY
from hazeline.sources.exchange import save_json
from hazeline.sources.feeds import responses_by_location
from hazeline.sources.run_store import RunStore
from hazeline.sources.tables import Tables
from hazeline.workspace import make_unique_path, materialize


def forecast_request_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each request has enough history before its request time to forecast."""
    tables = Tables(spark, sf_dir)
    requests = tables["forecast_requests"]
    return live.check_requests(
        requests, live.window_hours(requests, _load_requested_hours(tables))
    )


def live_frame(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's recent joined, gap-filled readings with derived weather columns."""
    tables = Tables(spark, sf_dir)
    live_df = live.live_frame(
        tables["forecast_requests"], _load_requested_hours(tables)
    )
    return live_df.selectExpr(*REQUEST_KEY, "datetime", *LIVE_COLUMNS)


def latest_feature_row(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 145 features for each request's latest hour and report incomplete requests."""
    tables = Tables(spark, sf_dir)
    recent_df = materialize(_build_recent_frame(tables))
    features_df = materialize(live.origin_features(recent_df).drop("timezone"))
    complete_df = features_df.filter("forall(features, value -> value IS NOT NULL)")
    requests = tables["forecast_requests"]
    unanswered_df = live.unanswered(requests, recent_df, complete_df, served=requests)
    save_json(unanswered_df, make_unique_path(spark, "unanswered"))
    return complete_df


def serving_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and reload the catalog, then return the serving model per location and horizon."""
    store = RunStore.fresh(spark)
    _build_catalog(Tables(spark, sf_dir)).save(store)
    catalog = ModelCatalog.load(store)
    models_df = catalog.choices.join(
        catalog.models.select("model_id", "feature_cols"), "model_id"
    )
    return models_df.select(*MODEL_KEY, "model_id", *HEADLINE_METRICS, "feature_cols")


def live_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's AQI forecasts with an error band and health advice."""
    tables = Tables(spark, sf_dir)
    return _forecasts_with_advice(
        _serve_requests(tables, make_unique_path(spark, "serving")), tables
    )


def serve_any_family(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `live_forecast` with the best models across all five model families.

    ARIMA and VARMA models resume from saved state.
    """
    tables = Tables(spark, sf_dir)
    return _forecasts_with_advice(
        _serve_requests(tables, make_unique_path(spark, "serving"), any_family=True),
        tables,
    )


def fetch_and_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `live_forecast` on feed data as of each request time, falling back to stored readings.

    ``air_fetched`` and ``weather_fetched`` count the window's joined hours fetched from each feed.
    """
    tables = Tables(spark, sf_dir)
    path = make_unique_path(spark, "serving")
    requests = tables["forecast_requests"]
    locations = tables["locations"]
    response_supplier = responses_by_location(tables["feed_responses"])
    stored_readings = [tables.readings(feed) for feed in FEEDS]
    results = fetch_and_serve(
        requests,
        response_supplier,
        locations,
        _build_catalog(tables),
        path,
        stored_readings,
    )
    return _forecasts_with_advice(results, tables, *FETCHED_FLAG_COLUMNS.values())


def serving_board(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every recorded model score with its rank and serving status, across all families."""
    tables = Tables(spark, sf_dir)
    leaderboard_df = _build_catalog(tables, any_family=True).listing(
        tables["model_scores"]
    )
    return leaderboard_df.select(
        *MODEL_KEY, *HEADLINE_METRICS, "rmse_rank", "is_serving"
    )


def series_model_states(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the end-of-week state history of each serving ARIMA and VARMA model."""
    tables = Tables(spark, sf_dir)
    state_store = SeriesStateStore(spark, make_unique_path(spark, "series"))
    models_df = materialize(_build_catalog(tables, any_family=True).series_winners())
    state_store.advance(models_df, tables.readings(AIR))
    return (
        state_store.read()
        .join(models_df, SERIES_KEY)
        .select("location_id", "model_name", *STATE)
    )


def unanswered_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the requests that could not be served, each with the reason."""
    return _serve_requests(
        Tables(spark, sf_dir), make_unique_path(spark, "serving")
    ).unanswered


def current_conditions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current air quality, weather and health category for each request."""
    tables = Tables(spark, sf_dir)
    latest_df = live.current_conditions(_build_recent_frame(tables))
    current_df = with_category(latest_df, tables["aqi_categories"])
    category_cols = ("aqi_class", "label", "severity")
    return current_df.select(
        *REQUEST_KEY, "datetime", "time_local", *DISPLAY_PLACES, *category_cols
    )


def recent_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last 72 values of AQI, PM2.5 and PM10 before each request."""
    return live.recent_observations(_build_recent_frame(Tables(spark, sf_dir)))


def worst_case_advisory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the health advisory for each request's highest current or forecast AQI."""
    tables = Tables(spark, sf_dir)
    recent_df, forecasts, _ = _serve_requests(
        tables, make_unique_path(spark, "serving")
    )
    worst_case_df = advisories.worst_case(forecasts, live.current_conditions(recent_df))
    return with_category(worst_case_df, tables["aqi_categories"]).select(
        *REQUEST_KEY,
        "horizon",
        "aqi",
        "aqi_class",
        "label",
        "color",
        "severity",
        "advice",
    )


def history_forecast_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Combine each served request's recent observations and forecasts into one timeline."""
    recent_df, forecasts, _ = _serve_requests(
        Tables(spark, sf_dir), make_unique_path(spark, "serving")
    )
    return advisories.timeline(forecasts, live.recent_observations(recent_df))


def forecast_document(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish one JSON document per served request and return its fields as columns."""
    tables = Tables(spark, sf_dir)
    path = make_unique_path(spark, "serving")
    results = _serve_requests(tables, path)
    documents = publish_documents(
        results, tables["locations"], tables["aqi_categories"], path
    )
    return advisories.flatten(documents)


def hourly_advisories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every stored hourly AQI reading with its health category and advice."""
    tables = Tables(spark, sf_dir)
    classified_df = tables.hours(AIR).withColumn("aqi_class", aqi_class("us_aqi"))
    advisories_df = with_category(classified_df, tables["aqi_categories"])
    return advisories_df.select(
        *HOUR_KEY, "us_aqi", "aqi_class", "class_rank", *CATEGORY_TEXTS
    )


def _build_catalog(tables: Tables, any_family: bool = False) -> ModelCatalog:
    series_models = tables["series_models"] if any_family else None
    return ModelCatalog.from_scores(
        tables["model_scores"], tables["stored_models"], None, series_models
    )


def _load_requested_hours(tables: Tables) -> DataFrame:
    return requested_hours(tables["forecast_requests"], *map(tables.readings, FEEDS))


def _build_recent_frame(tables: Tables) -> DataFrame:
    return recent_frame(
        tables["forecast_requests"], _load_requested_hours(tables), tables["locations"]
    )


def _serve_requests(tables: Tables, path: str, any_family: bool = False) -> Answers:
    requests = tables["forecast_requests"]
    catalog = _build_catalog(tables, any_family)
    return run_serving(
        requests, *map(tables.readings, FEEDS), tables["locations"], catalog, path
    )


def _forecasts_with_advice(
    results: Answers, tables: Tables, *extra_cols: str
) -> DataFrame:
    return with_category(results.forecasts, tables["aqi_categories"]).select(
        *REQUEST_KEY,
        *("horizon", "model_name", "origin_time", "target_time"),
        *(*BAND, "aqi_class", "severity", "advice", *extra_cols),
    )
