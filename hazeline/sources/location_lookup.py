"""Lookup table with a few rows per location, optimized for repeated small-batch reads."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.workspace import make_unique_path, materialize

BUCKET_ROWS_SETTING = "spark.hazeline.lookupBucketRows"
DEFAULT_BUCKET_ROWS = 20_000


class LocationLookup:
    """Hash-partitions rows by location into buckets of a fixed target size.

    Buckets are written once, so lookup cost scales with the request rather than the table size.
    """

    def __init__(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        self._rows = materialize(rows)
        rows_per_bucket = int(
            spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS))
        )
        self._buckets = math.ceil(self._rows.count() / rows_per_bucket)
        self._bucket = f"int(pmod(xxhash64(bigint(location_id)), {self._buckets}))"
        if self._buckets > 1:
            bucketed_df = self._rows.selectExpr(
                "*", f"{self._bucket} AS bucket"
            ).repartition("bucket")
            bucketed_df.write.partitionBy("bucket").parquet(
                path := make_unique_path(spark, "lookup")
            )
            self._rows = spark.read.schema(bucketed_df.schema).parquet(path)

    def rows_of(self, locations: DataFrame) -> DataFrame:
        """Return the rows for `locations`, using partition pruning to read only their buckets."""
        rows = self._rows
        if self._buckets > 1:
            bucket_ids = locations.selectExpr(f"collect_set({self._bucket})").first()[0]
            rows = rows.filter(F.col("bucket").isin(bucket_ids)).drop("bucket")
        return rows.join(locations, "location_id", "left_semi")
