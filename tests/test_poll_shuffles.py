"""Test how much data the polling job shuffles."""

from hazeline.schemas import AIR, FEEDS, HOUR_KEY, WEATHER
from hazeline.streaming.arrivals import union_feeds
from hazeline.streaming.polling import FeedPoller
from tests.building import make_learnable_hours, to_spark
from tests.measuring import shuffled_bytes


def test_measures_are_shuffled_once_to_deduplicate_and_once_to_write(spark, tmp_path):
    hourly_df = to_spark(spark, make_learnable_hours(1, 2000))
    air_df, weather_df = (
        hourly_df.selectExpr(
            *HOUR_KEY,
            "CAST(date(datetime) AS timestamp_ntz) AS fetched_at",
            *(
                f"{short_name} AS {name}"
                for name, short_name in feed.short_names.items()
            ),
        ).filter(str(feed is not AIR))
        for feed in FEEDS
    )
    poller = FeedPoller(spark, str(tmp_path))
    with shuffled_bytes(spark) as stage_bytes:
        poller.update(union_feeds(air_df, weather_df))
    assert poller.report().selectExpr("sum(hours_inserted)").first()[0] == 2000
    assert sum(size > 2000 * 8 * len(WEATHER.measures) for size in stage_bytes) == 2
