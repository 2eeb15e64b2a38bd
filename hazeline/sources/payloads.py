"""Validation and decoding of feed responses.

A valid body is a JSON object whose ``hourly`` field holds parallel arrays: ``time``, and one per
measure. Each body is parsed once, into Spark's variant type, and cast to `HOURLY_SCHEMA`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.times import PAYLOAD_TIME, parse_time
from hazeline.operators.ranking import first_per_group
from hazeline.schemas import FEEDS, HOUR_KEY, Feed

MEASURES = tuple(measure for feed in FEEDS for measure in feed.measures)
HOURLY_SCHEMA = "struct<time: array<string>, {}>".format(
    ", ".join(f"{measure}: array<double>" for measure in MEASURES)
)
IS_VALID = "verdict = 'valid'"

# The parser stops after one value. Wrapping the body in an array that ends with this marker
# ensures that a body with trailing content after its closing brace is also rejected.
_END_MARKER = "end of response body"
# JSON allows duplicate keys in an object, but Spark's parser accepts them only with this setting.
_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


def decode(responses: DataFrame) -> DataFrame:
    """Add a validation ``verdict`` and, for valid responses only, the typed arrays in ``hourly``.

    The verdict is the first match among ``no_answer``, ``http_error``, ``bad_json``,
    ``no_hourly``, ``no_time``, ``ragged`` (a measure is not an array of the same length as
    ``time``) and ``bad_time``; otherwise ``valid``. Missing measures and unknown fields are
    allowed, and duplicate keys resolve to the last value.
    """
    responses.sparkSession.conf.set(_DUPLICATE_KEYS_SETTING, True)
    is_ragged = " OR ".join(
        f"""feed = '{feed.name}'
            AND NOT array_size(payload.hourly.{measure}) <=> array_size(times)
            AND try_variant_get(parsed, '$[0].hourly.{measure}') IS NOT NULL"""
        for feed in FEEDS
        for measure in feed.measures
    )
    verdict = f"""CASE WHEN http_status IS NULL THEN 'no_answer'
                       WHEN http_status != 200 THEN 'http_error'
                       WHEN payload IS NULL THEN 'bad_json'
                       WHEN payload.hourly IS NULL THEN 'no_hourly'
                       WHEN times IS NULL THEN 'no_time'
                       WHEN {is_ragged} THEN 'ragged'
                       WHEN exists(times, time -> time IS NULL) THEN 'bad_time'
                       ELSE 'valid' END"""
    parsed = f"""IF(http_status = 200, try_parse_json(concat('[', body, ',"{_END_MARKER}"]')), NULL)"""
    payload = f"""IF(try_variant_get(parsed, '$[1]', 'string') = '{_END_MARKER}',
                     try_variant_get(parsed, '$[0]', 'struct<hourly: {HOURLY_SCHEMA}>'), NULL)"""
    times = F.transform(
        "payload.hourly.time", lambda text: parse_time(text, PAYLOAD_TIME)
    )
    hourly = F.when(
        F.expr(IS_VALID), F.col("payload.hourly").withField("time", F.col("times"))
    )
    return (
        responses.withColumn("parsed", F.expr(parsed))
        .withColumn("payload", F.expr(payload))
        .withColumn("times", times)
        .withColumn("verdict", F.expr(verdict))
        # The generator blocks predicate pushdown, which would parse each body many times.
        .select(
            *responses.columns,
            F.inline(F.array(F.struct("verdict", hourly.alias("hourly")))),
        )
    )


def explode_hourly_rows(
    decoded: DataFrame, feed: Feed, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode a feed's valid responses into rows of `keep_cols`, ``pos``, time and measures."""
    arrays = [
        F.expr(f"coalesce(hourly.{name}, array()) AS {name}") for name in feed.measures
    ]
    zipped = F.arrays_zip(F.col("hourly.time").alias("datetime"), *arrays)
    return (
        decoded.filter(F.col("feed") == feed.name)
        .select(*keep_cols, F.posexplode(zipped).alias("pos", "hour"))
        .select(*keep_cols, "pos", "hour.*")
    )


def first_hours(decoded: DataFrame, feed: Feed, order_by: Sequence[str]) -> DataFrame:
    """Return the first row per location and hour, ordered by `order_by`, then array position."""
    hourly_df = explode_hourly_rows(decoded, feed, ["location_id", *order_by])
    return first_per_group(hourly_df, HOUR_KEY, [*order_by, "pos"]).drop("pos")


def summarize_verdicts(decoded: DataFrame) -> DataFrame:
    """Return each response's verdict and, if it is valid, its hour count and time range."""
    return decoded.selectExpr(
        "response_id",
        "request_id",
        "location_id",
        "feed",
        "verdict",
        "array_size(hourly.time) AS hours",
        "array_min(hourly.time) AS first_hour",
        "array_max(hourly.time) AS last_hour",
    )


def get_invalid_responses(decoded: DataFrame) -> DataFrame:
    """Return the invalid responses with their original columns and verdict."""
    return decoded.filter(f"NOT {IS_VALID}").drop("hourly")
