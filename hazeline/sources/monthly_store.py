"""A Parquet table of hourly rows, partitioned by UTC month, with idempotent writes.

Only one writer is supported at a time. A writer can be interrupted at any point and safely rerun.

Large stores subdivide each month into buckets by location. A *partition* here is the directory of
one month, or of one bucket within it; it is the unit that an update reads and rewrites.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline.functions.times import month_tag
from hazeline.operators.lanes import Lanes, month_number
from hazeline.schemas import HOUR_KEY, Feed
from hazeline.sources.files import Folder, UniqueFolder
from hazeline.workspace import with_join_hint, materialize, get_shuffle_partitions

BUCKETS_SETTING = "spark.hazeline.storeBuckets"
MONTH_KEY = ["location_id", "month_tag"]

_SHUFFLE_PARTITIONS_PER_BUCKET = 256
_FILES = {"compression": "zstd"}
_MONTH = "month_tag="
_BUCKET = "bucket="
_BUCKET_COUNT = "_buckets_"


class MonthlyStore:
    """A table that is unique by `key` and partitioned by the month of its `time` column.

    Jobs that write whole months should enable `bulk`. Rows are then shuffled in compressed form
    using `lanes`, and each output file is sorted by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = tuple(HOUR_KEY),
        time: str = "datetime",
        bulk: bool = False,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(f"{schema}, month_tag string")
        self.key = list(key)
        self.time = time
        self.bulk = bulk
        self.buckets = self._bucket_count()

    @classmethod
    def of_feed(
        cls, spark: SparkSession, root: str, feed: Feed, bulk: bool = False
    ) -> MonthlyStore:
        """Open a feed's raw store. The fetch time, response ID and request ID are nullable."""
        schema = f"{feed.readings_schema}, response_id bigint, request_id bigint"
        return cls(spark, f"{root}/{feed.name}", schema, bulk=bulk)

    def months(self) -> list[str]:
        return _list_suffixes(self.folder, _MONTH)

    def bucket(self) -> Column:
        """Return the hash bucket of a row's location."""
        return F.expr(f"pmod(xxhash64(bigint(location_id)), {self.buckets})")

    def lanes(self, df: DataFrame) -> Lanes:
        """Return the `Lanes` that cluster `df` by this store's partitions."""
        return Lanes.of(df, self.bucket(), month_number(self.time))

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the stored rows, with ``month_tag``. Directories outside `months` are not listed."""
        stored_months = self.months()
        selected = (
            stored_months
            if months is None
            else sorted(set(months) & set(stored_months))
        )
        return self._read([f"{_MONTH}{month}" for month in selected])

    def versions(self, df: DataFrame) -> dict[str, int]:
        """Return a fingerprint per input partition of `df` that changes whenever its files do."""
        versions = defaultdict(int)
        for file in df.inputFiles():
            partition, _, name = file[file.rindex(_MONTH) :].rpartition("/")
            versions[partition] ^= int.from_bytes(
                hashlib.sha256(name.encode()).digest()[:7]
            )
        return versions

    def read_parts(self, partitions: Collection[str]) -> DataFrame:
        return self._read(self._stored(partitions))

    def within(self, partitions: Collection[str]) -> Column:
        """Return a predicate matching rows whose location and ``month_tag`` are in `partitions`."""
        return F.col("month_tag").isin(
            _get_partition_months(partitions)
        ) & self._part().isin(list(partitions))

    def read_location_months(self, keys: DataFrame) -> DataFrame:
        """Read the (location, ``month_tag``) pairs in `keys`, scanning only their partitions."""
        keys = materialize(keys.select(*MONTH_KEY).distinct())
        partitions, count = keys.select(
            F.collect_set(self._part()), F.count("*")
        ).first()
        return self.read_parts(partitions).join(
            with_join_hint(keys, count), MONTH_KEY, "left_semi"
        )

    def read_locations(self, keys: DataFrame) -> DataFrame:
        """Read all rows for the locations in `keys`, scanning only their buckets."""
        if not (partitions := self._parts_in(self.months())):
            return self._read(partitions)
        keys = materialize(keys.select("location_id").distinct())
        buckets, count = keys.select(F.collect_set(self.bucket()), F.count("*")).first()
        selected = [
            path
            for path in partitions
            if int(path.partition(_BUCKET)[2] or 0) in buckets
        ]
        return self._read(selected).join(
            with_join_hint(keys, count), "location_id", "left_semi"
        )

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is not yet stored, materialized, with ``month_tag``.

        Reads only the partitions that `df` maps to, and compares only keys within its locations
        and date range.
        """
        self.finish_rewrites()
        incoming = materialize(df.withColumn("month_tag", month_tag(self.time)))
        if not self.months():
            return incoming
        date_bounds = (
            F.expr(f"date({agg}({self.time})) AS {agg}") for agg in ("min", "max")
        )
        months = incoming.groupBy(*MONTH_KEY).agg(*date_bounds)
        partitions, count, min_date, max_date = months.select(
            F.collect_set(self._part()), F.count("*"), F.min("min"), F.max("max")
        ).first()
        if not partitions:
            return incoming
        start, end = (F.expr(f"TIMESTAMP_NTZ '{day}'") for day in (min_date, max_date))
        in_range = F.col(self.time).between(start, end + F.expr("INTERVAL 1 DAY"))
        stored = self.read_parts(partitions).filter(in_range)
        stored_keys = stored.join(
            with_join_hint(months, count), MONTH_KEY, "left_semi"
        ).select(*self.key)
        return materialize(
            incoming.join(stored_keys.hint("merge"), self.key, "left_anti")
        )

    def insert_absent(self, df: DataFrame, clustered: bool = False) -> DataFrame:
        """Append and return the rows whose key is not yet stored. `df` must be unique by key.

        Existing rows and files are never modified, so a replay adds nothing. See `replace_all` for
        `clustered`; it only helps when the store is empty, as the anti join reshuffles the rows.
        """
        new_rows = self.absent(df)
        self.append(new_rows, clustered and not self.months())
        return new_rows

    def merge(self, df: DataFrame) -> None:
        """Combine `insert_absent` and `compact` in one step, so each row is sorted only once."""
        new_rows = self.absent(df)
        partitions = self._parts_of(new_rows)
        existing = self._stored(partitions)
        if len(existing) < len(partitions):
            self.append(
                new_rows.filter(~self.within(existing)) if existing else new_rows
            )

        def add_new_rows(stored: DataFrame) -> DataFrame:
            return stored.unionByName(
                new_rows.filter(self.within(existing)), allowMissingColumns=True
            )

        self._rewrite(
            {*existing, *self._with_several_runs(self.months())}, add_new_rows
        )

    def append(self, df: DataFrame, clustered: bool = False) -> None:
        """Append rows whose keys are known to be new."""
        self._record_buckets()
        self._sorted_writer(materialize(df), clustered).mode("append").parquet(
            self.folder.path
        )

    def replace_all(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite the whole table with `df`. An interrupted overwrite must be rerun.

        If `df` is already `clustered`, so that each task holds rows of few partitions, it is
        written without a shuffle. Each file is then sorted by key, not each partition by time.
        """
        writer = self._sorted_writer(df, clustered).mode("overwrite")
        writer.option("partitionOverwriteMode", "static").parquet(self.folder.path)
        self._record_buckets()

    def replace_location_months(
        self, df: DataFrame, keys: DataFrame, clustered: bool = False
    ) -> None:
        """Overwrite the (location, ``month_tag``) pairs in `keys` with `df`.

        Other locations keep their rows, and other partitions are neither read nor written. See
        `replace_all` for `clustered`; `keys` must then be broadcast so that retained rows stay
        clustered.
        """

        def replace_rows(stored: DataFrame) -> DataFrame:
            retained = stored.join(keys, MONTH_KEY, "left_anti")
            return retained.unionByName(df, allowMissingColumns=True)

        self.finish_rewrites()
        self._rewrite(self._parts_of(keys), replace_rows, clustered)

    def compact(
        self,
        months: Collection[str] | None = None,
        keep: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Merge the sorted runs left by inserts into one per partition of `months` (default: all).

        Partitions with multiple runs are detected from their files, so the next compaction covers
        any that was missed. `keep` can filter the rows of those partitions during the rewrite.
        """
        self.finish_rewrites()
        self._rewrite(
            self._with_several_runs(self.months() if months is None else months), keep
        )

    def finish_rewrites(self) -> None:
        """Complete any rewrite that was interrupted while overwriting its partitions."""
        staging_root = self.folder / "_staged"
        for staging_dir in (staging_root / name for name in staging_root.names()):
            if (staging_dir / "_complete").exists() and not (
                staging_dir / "_published"
            ).exists():
                self._publish(staging_dir)

    def _rewrite(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        clustered: bool = False,
    ) -> None:
        """Rewrite `partitions` by applying `transform`, whose output must stay within them.

        An overwrite deletes a partition before its replacement is in place. The new rows are
        therefore staged first, unsorted, so the next write can finish an interrupted rewrite.
        """
        if not partitions:
            return
        self._record_buckets()
        staging_dir = UniqueFolder(self.folder / "_staged")
        existing = self._stored(partitions)
        transformed = self._tagged(transform(self._read(existing)))
        transformed.write.options(**_FILES).parquet(f"{staging_dir.path}/rows")
        for emptied in set(existing).difference(
            self._parts_of(self._staged_rows(staging_dir))
        ):
            (staging_dir / "_emptied" / emptied.replace("/", ",")).create()
        if clustered:
            (staging_dir / "_grouped").create()
        (staging_dir / "_complete").create()
        self._publish(staging_dir)
        staging_dir.remove()

    def _record_buckets(self) -> None:
        (self.folder / f"{_BUCKET_COUNT}{self.buckets}").create()

    def _publish(self, staging_dir: Folder) -> None:
        clustered = (staging_dir / "_grouped").exists()
        writer = self._sorted_writer(self._staged_rows(staging_dir), clustered).mode(
            "overwrite"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.folder.path)
        empty_df = self._read([]).drop("month_tag")
        for name in (staging_dir / "_emptied").names():
            empty_df.write.mode("overwrite").parquet(
                f"{self.folder.path}/{name.replace(',', '/')}"
            )
        (staging_dir / "_published").create()

    def _bucket_count(self) -> int:
        """Return the bucket count, fixed at first write by session config or else cluster size."""
        if recorded := _list_suffixes(self.folder, _BUCKET_COUNT):
            return int(recorded[0])
        default = math.ceil(
            get_shuffle_partitions(self.spark) / _SHUFFLE_PARTITIONS_PER_BUCKET
        )
        return (
            1
            if self.months()
            else int(self.spark.conf.get(BUCKETS_SETTING, str(default)))
        )

    def _layout(self) -> dict[str, Column]:
        bucket = {"bucket": self.bucket()} if self.buckets > 1 else {}
        return {"month_tag": F.col("month_tag")} | bucket

    def _part(self) -> Column:
        levels = (
            F.concat(F.lit(f"{name}="), value) for name, value in self._layout().items()
        )
        return F.concat_ws("/", *levels)

    def _parts_of(self, df: DataFrame) -> list[str]:
        return df.select(F.collect_set(self._part())).first()[0]

    def _parts_in(self, months: Iterable[str]) -> list[str]:
        folders = [
            f"{_MONTH}{month}" for month in sorted(set(months) & set(self.months()))
        ]
        if self.buckets == 1:
            return folders
        return [
            f"{f}/{_BUCKET}{n}"
            for f in folders
            for n in _list_suffixes(self.folder / f, _BUCKET)
        ]

    def _with_several_runs(self, months: Iterable[str]) -> list[str]:
        return [
            path
            for path in self._parts_in(months)
            if _count_writes(self.folder / path) > 1
        ]

    def _stored(self, partitions: Collection[str]) -> list[str]:
        return sorted(
            set(partitions).intersection(
                self._parts_in(_get_partition_months(partitions))
            )
        )

    def _read(self, partitions: Sequence[str]) -> DataFrame:
        if not partitions:
            return self.spark.range(0).to(self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(
            *(f"{self.folder.path}/{path}" for path in partitions)
        ).drop("bucket")

    def _staged_rows(self, staging_dir: Folder) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{staging_dir.path}/rows")

    def _tagged(self, df: DataFrame) -> DataFrame:
        return df.withColumn("month_tag", month_tag(self.time)).to(self.schema)

    def _sorted_writer(self, df: DataFrame, clustered: bool = False) -> DataFrameWriter:
        """Sort `df` and return a partitioned writer for it.

        A global sort spreads a large partition over many tasks and keeps a small one together.
        """
        partition_cols = self._layout()
        if self.bulk and not clustered:
            df = self.lanes(df).deal(df.drop("month_tag"))
            clustered = True
        output_df = self._tagged(df).withColumns(partition_cols)
        if clustered:
            output_df = output_df.sortWithinPartitions(*partition_cols, *self.key)
        else:
            output_df = output_df.orderBy(*partition_cols, self.time, "location_id")
        return output_df.write.options(**_FILES).partitionBy(*partition_cols)


def _get_partition_months(partitions: Iterable[str]) -> set[str]:
    return {path.partition("/")[0].removeprefix(_MONTH) for path in partitions}


def _list_suffixes(folder: Folder, prefix: str) -> list[str]:
    return [
        name.removeprefix(prefix) for name in folder.names() if name.startswith(prefix)
    ]


def _count_writes(partition_dir: Folder) -> int:
    """Count the distinct write IDs in Spark's file names, ``part-<task>-<write ID>...``."""
    return len(
        {name.partition("-")[2][:36] for name in _list_suffixes(partition_dir, "part-")}
    )
