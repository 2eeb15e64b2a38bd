"""Compare the shuffle size of building training rows with the raw size of the measures."""

import pandas as pd

from hazeline.operators.segments import SEGMENT_ROWS_SETTING
from hazeline.queries.features import feature_frame
from hazeline.schemas import FEEDS, HOUR_KEY
from tests.building import make_learnable_hours, make_empty_locations, to_spark
from tests.measuring import shuffled_bytes


def test_total_shuffle_size_is_under_half_the_raw_size(spark, setting, tmp_path):
    setting(SEGMENT_ROWS_SETTING, 4096)
    hourly_pdf = pd.concat(
        make_learnable_hours(location, 2000) for location in range(3)
    ).round(1)
    for feed, table in zip(FEEDS, ("air_readings", "weather_readings")):
        measures = (
            f"{short_name} AS {name}" for name, short_name in feed.short_names.items()
        )
        readings_df = to_spark(spark, hourly_pdf).selectExpr(
            *HOUR_KEY, "datetime AS fetched_at", *measures
        )
        readings_df.write.parquet(f"{tmp_path}/{table}.parquet")
    make_empty_locations(spark).write.parquet(f"{tmp_path}/locations.parquet")
    with shuffled_bytes(spark) as stage_bytes:
        feature_table = feature_frame(spark, str(tmp_path)).toArrow()
    assert len(feature_table) == len(hourly_pdf) - 3 * 169
    assert sum(stage_bytes) < 4 * hourly_pdf.size
