"""Ingestion queries: plan API calls, parse responses, read CSVs and load the monthly stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators.periods import date_chunks, month_ranges
from hazeline.operators.readings import with_local_time
from hazeline.plans.datasets import load_training_csv, scan_raw_csv
from hazeline.plans.ingest import (
    IngestReport,
    answer_calls,
    merge_readings,
    plan_calls,
    read_feed,
    run_ingest,
    validate_responses,
)
from hazeline.schemas import AIR, HOUR_KEY, SIGNALS, WEATHER, WEATHER_COLUMNS
from hazeline.sources.csv_folders import (
    TRAINING_FOLDER,
    check_training_headers,
    describe_contents,
)
from hazeline.sources.feeds import air_rows, failed_calls, saved_responses, weather_rows
from hazeline.sources.monthly_store import MonthlyStore
from hazeline.sources.payloads import decode, explode_hourly_rows, summarize_verdicts
from hazeline.sources.tables import Tables
from hazeline.workspace import make_unique_path


def request_month_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each ingest request's date range at month boundaries."""
    return month_ranges(Tables(spark, sf_dir)["ingest_requests"])


def weather_fetch_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each ingest request's months into weather API calls covering at most 20 days."""
    return date_chunks(request_month_ranges(spark, sf_dir))


def response_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each saved response's validation result. Quarantine invalid ones with their body."""
    responses = Tables(spark, sf_dir)["feed_responses"]
    return summarize_verdicts(
        validate_responses(responses, make_unique_path(spark, "responses"))
    )


def air_payload_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the parallel arrays in each valid air quality response into typed hourly rows."""
    responses = Tables(spark, sf_dir)["feed_responses"]
    successful_responses = responses.filter(
        f"feed = '{AIR.name}' AND http_status = 200"
    )
    decoded = decode(successful_responses.dropDuplicates(["response_id"]))
    return explode_hourly_rows(decoded, AIR, ["response_id", "location_id"])


def air_source_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read each air quality call's regional data, falling back to global data if there is none."""
    responses = Tables(spark, sf_dir)["feed_responses"]
    return air_rows(read_feed(responses, AIR, make_unique_path(spark, "air-calls")))


def weather_source_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Combine each request's weather chunks into a single hourly series."""
    responses = Tables(spark, sf_dir)["feed_responses"]
    return weather_rows(
        read_feed(responses, WEATHER, make_unique_path(spark, "weather-calls"))
    )


def ingest_feeds_to_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest each request's saved responses into new stores and return a per-request report."""
    return _ingest(spark, sf_dir).requests


def failed_feed_calls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ingest API calls that received no valid response, with the failure reason."""
    tables = Tables(spark, sf_dir)
    calls = plan_calls(tables["ingest_requests"])
    return failed_calls(answer_calls(calls, saved_responses(tables["feed_responses"])))


def ingested_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the month partitions the ingest job wrote to each store, with inserted row counts."""
    return _ingest(spark, sf_dir).months_written


def raw_csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read monthly air quality CSVs as a typed table, taking duplicate hours from the first file."""
    path = Tables(spark, sf_dir).unpack_csv_files(AIR.name)
    return scan_raw_csv(spark, path, AIR, f"{path}/report")


def monthly_store_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seed a store from the CSV files, merge in all fetched air readings, and return its rows."""
    store_path = make_unique_path(spark, "store")
    MonthlyStore.of_feed(spark, store_path, AIR).insert_absent(
        raw_csv_scan(spark, sf_dir)
    )
    merged = merge_readings(Tables(spark, sf_dir).readings(AIR), AIR, store_path)
    # Rows loaded from CSV have no fetch timestamp.
    origin_expr = "IF(fetched_at IS NULL, 'stored', 'inserted') AS origin"
    return merged.selectExpr(*HOUR_KEY, "month_tag", origin_expr, *AIR.measures)


def training_csv_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each training file's header and list any missing required columns."""
    files = Tables(spark, sf_dir)["csv_files"].filter(
        F.col("folder") == TRAINING_FOLDER
    )
    return check_training_headers(describe_contents(files)).select(
        "file_id",
        "location_id",
        "accepted",
        "missing_columns",
        "weather_columns",
        "data_lines",
    )


def training_csv_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load valid training files as one row per location and timestamp, in UTC and local time."""
    tables = Tables(spark, sf_dir)
    path = tables.unpack_csv_files(TRAINING_FOLDER)
    hourly = load_training_csv(spark, f"{path}/{TRAINING_FOLDER}", f"{path}/report")
    return with_local_time(hourly, tables["locations"]).selectExpr(
        "location_id",
        "datetime AS datetime_utc",
        "datetime_local",
        *SIGNALS,
        *WEATHER_COLUMNS,
    )


def _ingest(spark: SparkSession, sf_dir: str) -> IngestReport:
    tables = Tables(spark, sf_dir)
    response_provider = saved_responses(tables["feed_responses"])
    return run_ingest(
        tables["ingest_requests"], response_provider, make_unique_path(spark, "store")
    )
