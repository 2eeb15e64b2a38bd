"""Write and read web pages as dictionary-compressed WARC 1.1 archives.

Three extension fields store metadata the standard does not cover: ``Page-ID``,
``Refers-To-Page-ID`` and, because revisit records have no payload, ``Payload-Length``.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.columns import salt_column, as_text
from hazeline.llm.zstd_archives import (
    TARGET_ARCHIVE_BYTES,
    read_archives,
    train_dictionary,
    write_archives,
)
from hazeline.workspace import prepare_lookup_table

MIN_REVISIT_BYTES = 1000
DICTIONARY_SAMPLES = 1000

_SAMPLE_BYTES = 32 << 10
_PLACEHOLDER_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


def write_warc(
    pages_df: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    dictionary_samples: int = DICTIONARY_SAMPLES,
    archive_bytes: int = TARGET_ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new folder at `path`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    ID becomes the response record and the others become revisit records. Null IDs sort lowest.
    Duplicate rows each produce a record of the same type. Null HTML becomes an empty payload, a
    null URL becomes ``about:blank``, and whitespace in URLs is percent-encoded. Other columns are
    ignored, and empty input produces an archive with no records.

    The dictionary is trained on up to `dictionary_samples` records sampled across the table, each
    truncated to 32 KiB. `captured_at` sets the record timestamp and defaults to the current time.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures_df = _build_captures(pages_df)
    revisit_targets_df = prepare_lookup_table(
        _select_revisit_targets(captures_df, min_revisit_bytes)
    )

    def build_records(df: DataFrame) -> DataFrame:
        joined_df = df.join(revisit_targets_df, ["digest", "salt"], "left")
        return joined_df.select(_serialize_record(date).alias("record"))

    sample_fraction = min(dictionary_samples / max(pages_df.count(), 1), 1.0)
    sample_df = build_records(_build_captures(pages_df.sample(sample_fraction, seed=0)))
    sample_df = sample_df.select(F.substring("record", 1, _SAMPLE_BYTES)).limit(
        dictionary_samples
    )
    dictionary = train_dictionary(sorted(bytes(row[0]) for row in sample_df.collect()))
    write_archives(
        build_records(captures_df), path, dictionary, archive_bytes=archive_bytes
    )


def read_warc(spark: SparkSession, path: str, marked: bool = True) -> DataFrame:
    """Read a folder of archives into one row per response or revisit record.

    If `marked` is true, the folder must contain a completion marker.

    Columns: `page_id`, `url`, `record_type`, `refers_to` (the page ID a revisit references),
    `payload` (null for revisits), `payload_bytes`, `payload_digest` (hex SHA-1), and the record's
    `archive`, `offset` and `stored_bytes`. Payload size and digest are computed from the payload
    for responses and read from the headers for revisits.
    """
    record = F.col("record")
    # Latin-1 maps each byte to one character, so character offsets equal byte offsets.
    latin1_headers = F.regexp_extract(
        F.decode(record, "ISO-8859-1"), r"(?s)^.*?\r\n\r\n.*?\r\n\r\n", 0
    )
    records_df = read_archives(spark, path, marked).withColumn(
        "head_bytes", F.length(latin1_headers)
    )
    headers = F.substring(record, 1, F.col("head_bytes")).cast("string")
    records_df = records_df.withColumn(
        "fields", F.substring_index(headers, _BLANK_LINE.decode(), 1)
    )

    def extract_header(name: str) -> Column:
        return F.regexp_extract("fields", rf"(?i)\r\n{name}: ?([^\r]*)", 1)

    payload_size = F.length(record) - F.col("head_bytes") - len(_BLANK_LINE)
    typed_df = records_df.withColumn("record_type", extract_header("WARC-Type"))
    is_response = F.col("record_type") == "response"
    payload = F.when(
        is_response, F.substring(record, F.col("head_bytes") + 1, payload_size)
    )
    captures_df = typed_df.filter(is_response | (F.col("record_type") == "revisit"))
    declared_digest = F.substring_index(extract_header("WARC-Payload-Digest"), ":", -1)
    declared_size = extract_header("Payload-Length").try_cast("long")
    return captures_df.withColumn("payload", payload).select(
        extract_header("Page-ID").try_cast("long").alias("page_id"),
        F.nullif(extract_header("WARC-Target-URI"), F.lit(_PLACEHOLDER_URL)).alias(
            "url"
        ),
        "record_type",
        extract_header("Refers-To-Page-ID").try_cast("long").alias("refers_to"),
        "payload",
        F.coalesce(F.length("payload"), declared_size).alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), declared_digest).alias("payload_digest"),
        "archive",
        "offset",
        "stored_bytes",
    )


def _build_captures(pages_df: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url").cast("string"), F.lit(_PLACEHOLDER_URL))
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    payload = as_text("html").cast("binary")
    return pages_df.select(
        F.struct(F.col("page_id").cast("long").alias("id"), url.alias("url")).alias(
            "page"
        ),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
        salt_column(pages_df.sparkSession, "page_id", "url").alias("salt"),
    )


def _select_revisit_targets(captures_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the response page for each duplicated payload, with one row per salt in use."""
    by_digest = captures_df.filter(F.length("payload") >= min_bytes).groupBy("digest")
    duplicates_df = by_digest.agg(
        F.max("page").alias("original"),
        F.count("*").alias("pages"),
        F.collect_set("salt").alias("salts"),
    ).filter("pages > 1")
    return duplicates_df.select("digest", "original", F.explode("salts").alias("salt"))


def _serialize_record(date: str) -> Column:
    page = F.col("page")
    original = F.col("original")
    payload_size = F.length("payload")
    is_revisit = original.isNotNull() & ~original["id"].eqNullSafe(page["id"])
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": payload_size,
        },
    )
    warc_headers = _serialize_headers(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id(page, date),
            "WARC-Date": F.lit(date),
            "WARC-Target-URI": page["url"],
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, _record_id(original, date)),
            "WARC-Refers-To-Target-URI": F.when(is_revisit, original["url"]),
            "WARC-Refers-To-Date": F.when(is_revisit, date),
            "Page-ID": page["id"],
            "Refers-To-Page-ID": F.when(is_revisit, original["id"]),
            "Payload-Length": F.when(is_revisit, payload_size),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.length(http_headers)
            + F.when(is_revisit, 0).otherwise(payload_size),
        },
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(warc_headers, http_headers, body, F.lit(_BLANK_LINE))


def _serialize_headers(start_line: str, fields: dict[str, Column]) -> Column:
    """Serialize the start line, non-null header fields and a trailing blank line to bytes."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n")).cast("binary")


def _record_id(page: Column, date: str) -> Column:
    """Build a name-based UUID so revisits can reference responses and retries are deterministic."""
    name_hash = F.md5(
        F.concat_ws(" ", F.lit(date), page["id"].cast("string"), page["url"], "digest")
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
