"""Read and write folders of CSV files whose headers differ from file to file.

Folders are partitioned by location: ``<folder>/location_id=<id>/<file name>``. Files outside a
partition directory default to location 0, so single-city data needs no partitioning.

Spark's CSV reader applies one column order to all files and does not expose line order, which
deduplication needs in order to keep the first occurrence. Files are therefore read as text, with
large files split across tasks, and each line is joined to its file's header to map its fields to
the declared columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.numeric import parse_number
from hazeline.functions.times import RAW_CSV_TIME, parse_time
from hazeline.operators.ranking import first_per_group
from hazeline.operators.skew import join_lookup
from hazeline.schemas import HOUR_KEY, SIGNALS, WEATHER_COLUMNS, Feed
from hazeline.sources.files import Folder
from hazeline.workspace import materialize, repartition_by_keys

TRAINING_FOLDER = "training"
REQUIRED_TRAINING_COLUMNS = ("datetime", *SIGNALS)

_MANIFEST_PATH = "_names/table"
_MANIFEST_SCHEMA = "location_id bigint, file_name string, shelf int, file bigint"
_FILE_PATH_PATTERN = r"(?:/location_id=(-?\d+))?/([^/]+)$"
_PART_FILE_PATTERN = r"/shelf=(\d+)/part-[^/]+\.c(\d+)\.txt[^/]*$"
_IDS_PER_PARTITION = 2**33


class CsvFolder(NamedTuple):
    """File metadata and raw lines of a CSV folder.

    `files` has ``path``, ``location_id``, ``file_name`` and the first line as ``header``.
    `lines` has ``path``, ``line`` and ``place``, the sort key for lines within a file.
    """

    files: DataFrame
    lines: DataFrame


class ParsedFiles(NamedTuple):
    """Rows deduplicated by location and timestamp, and lines rejected for invalid timestamps."""

    hours: DataFrame
    bad_lines: DataFrame


def write_folder(files: DataFrame, path: str) -> None:
    """Write rows of ``location_id``, ``file_name`` and ``content`` as files in a new folder.

    File names can be arbitrary text, so output files are numbered and a manifest records their
    names and locations. Creating, committing and listing a directory costs more than a small file,
    so each task writes all its files to one ``shelf`` partition, numbered from 0 by the writer.
    """
    key_cols = ["location_id", "file_name"]
    partitioned_df = materialize(
        repartition_by_keys(files.select(*key_cols, "content"), *key_cols)
    ).selectExpr(
        "*",
        "spark_partition_id() AS shelf",
        f"monotonically_increasing_id() % {_IDS_PER_PARTITION} AS file",
    )
    contents = partitioned_df.sortWithinPartitions("shelf", "file").select(
        "shelf", "content"
    )
    contents.write.option("maxRecordsPerFile", 1).partitionBy("shelf").text(path)
    partitioned_df.drop("content").write.parquet(f"{path}/{_MANIFEST_PATH}")


def read_folder(spark: SparkSession, path: str, allow_empty: bool = False) -> CsvFolder:
    """Read a folder of CSV files, raising an error if there are none unless `allow_empty` is set.

    Opening a small file costs more than reading it, so the lines are materialized for reuse.
    """
    folder = Folder(spark, path)
    paths = [folder.path] if folder.exists() else []
    lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        "struct(_metadata.file_block_start AS block, monotonically_increasing_id() AS n) AS place",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )
    lines = materialize(lines)
    first_blocks = lines.filter("place.block = 0").groupBy("path")
    files = materialize(
        _with_file_metadata(
            first_blocks.agg(F.expr("min_by(line, place.n) AS header")), folder
        )
    )
    if not allow_empty and files.isEmpty():
        raise FileNotFoundError(f"There are no CSV files in {path}")
    return CsvFolder(files, lines)


def parse_files(
    folder: CsvFolder, columns: Sequence[str], timestamp_format: str
) -> ParsedFiles:
    """Parse ``datetime`` and the numeric `columns` from each file, matching by header name.

    Missing columns and values that are not finite numbers become null. Rows are deduplicated by
    location and timestamp, keeping the first by file name and then by line order.
    """
    column_names = ["datetime", *columns]
    index_exprs = (
        f"int(array_position(split(header, ','), '{name}')) - 1 AS {name}"
        for name in column_names
    )
    files = folder.files.selectExpr("path", "location_id", "file_name", *index_exprs)
    lines = (
        join_lookup(folder.lines, files, ["path"], "line")
        .filter("line != ''")
        .withColumn("cells", F.split("line", ","))
        .withColumns({name: F.expr(f"get(cells, {name})") for name in column_names})
        .withColumn("datetime", parse_time(F.col("datetime"), timestamp_format))
    )
    order_cols = ["file_name", "place"]
    valid_df = lines.filter("datetime IS NOT NULL").select(
        *HOUR_KEY,
        *order_cols,
        *(parse_number(F.col(name)).alias(name) for name in columns),
    )
    invalid_df = lines.filter("datetime IS NULL").select(
        "location_id", "file_name", "line"
    )
    return ParsedFiles(
        first_per_group(valid_df, HOUR_KEY, order_cols).drop("place"),
        invalid_df.exceptAll(folder.files.select("location_id", "file_name", "header")),
    )


def parse_raw_files(folder: CsvFolder, feed: Feed) -> ParsedFiles:
    """Parse a feed's monthly files, which use source field names and UTC timestamps."""
    return parse_files(folder, feed.measures, RAW_CSV_TIME)


def describe_contents(files: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with its ``header`` and ``data_lines`` count."""
    data_lines = F.filter(
        F.split("content", r"\r?\n"), lambda line, index: (index > 0) & (line != "")
    )
    header = F.regexp_replace(F.substring_index("content", "\n", 1), r"\r\z", "")
    summary_cols = {"header": header, "data_lines": F.size(data_lines).cast("bigint")}
    return files.withColumns(summary_cols).drop("content")


def check_training_headers(
    files: DataFrame, weather_cols: Sequence[str] = WEATHER_COLUMNS
) -> DataFrame:
    """Validate each header, adding ``accepted``, ``missing_columns`` and ``weather_columns``."""
    header = F.split("header", ",")
    missing = F.array_except(F.lit(list(REQUIRED_TRAINING_COLUMNS)), header)
    return files.withColumns(
        {
            "accepted": F.size(missing) == 0,
            "missing_columns": missing,
            "weather_columns": F.array_intersect(F.lit(list(weather_cols)), header),
        }
    )


def _with_file_metadata(files: DataFrame, folder: Folder) -> DataFrame:
    """Add ``location_id`` and ``file_name`` from the manifest, falling back to parsing ``path``."""
    location_id, file_name = (
        F.regexp_extract("path", _FILE_PATH_PATTERN, group) for group in (1, 2)
    )
    location_id = F.coalesce(location_id.try_cast("bigint"), F.lit(0))
    file_name = F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B")))
    if (folder / _MANIFEST_PATH).exists():
        manifest_df = folder.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{folder.path}/{_MANIFEST_PATH}"
        )
        join_keys = {
            column: F.regexp_extract("path", _PART_FILE_PATTERN, group).try_cast(
                "bigint"
            )
            for group, column in enumerate(("shelf", "file"), start=1)
        }
        files = (
            files.withColumns(join_keys)
            .join(manifest_df, list(join_keys), "left")
            .drop(*join_keys)
        )
        location_id = F.coalesce("location_id", location_id)
        file_name = F.coalesce("file_name", file_name)
    return files.withColumns({"location_id": location_id, "file_name": file_name})
