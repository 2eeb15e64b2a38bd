"""A folder of input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators.readings import deduplicate_feed, build_hourly_table
from hazeline.schemas import AIR, WEATHER, Feed
from hazeline.sources.csv_folders import write_folder
from hazeline.sources.files import Folder
from hazeline.workspace import run_concurrently, make_unique_path

_READINGS_TABLES = {AIR.name: "air_readings", WEATHER.name: "weather_readings"}


class Tables:
    """Loads the tables in a folder by name, as in ``tables["locations"]``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        return Folder(self._spark, f"{self._folder}/{name}.parquet").exists()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._spark.read.parquet(
                f"{self._folder}/{name}.parquet"
            )
        return self._opened[name]

    def readings(self, feed: Feed) -> DataFrame:
        """Return all raw rows fetched from a feed."""
        return self[_READINGS_TABLES[feed.name]]

    def hours(self, feed: Feed) -> DataFrame:
        """Return a feed's earliest reading per location and hour, with short column names."""
        return deduplicate_feed(self.readings(feed), feed)

    def paired_hours(self, whole: bool = True, packed: bool = False) -> DataFrame:
        """Return the hours present in both feeds. Jobs using few measures can disable `whole`."""
        return build_hourly_table(
            self.readings(AIR), self.readings(WEATHER), whole, packed
        )

    def unpack_csv_files(self, *folders: str) -> str:
        """Extract `folders` from the ``csv_files`` table to a unique path, and return that path."""
        files = self["csv_files"]
        path = make_unique_path(self._spark, "csv")

        def unpack_folder(folder: str) -> None:
            write_folder(files.filter(F.col("folder") == folder), f"{path}/{folder}")

        run_concurrently(
            self._spark, (partial(unpack_folder, folder) for folder in folders)
        )
        return path
