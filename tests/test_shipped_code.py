"""Test that code serialized for executors does not capture materialized DataFrames."""

from pyspark import cloudpickle

from hazeline.sources.feed_source import FeedSource
from hazeline.workspace import materialize


def test_feed_source_is_picklable_while_materialized_dataframe_is_in_use(spark):
    materialized_df = materialize(spark.range(1))
    assert cloudpickle.dumps(FeedSource)
    assert materialize(materialized_df) is materialized_df
