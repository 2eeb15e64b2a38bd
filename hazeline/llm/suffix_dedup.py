"""Exact substring deduplication: remove passages seen in an earlier document (Lee et al., 2022).

All suffixes of the corpus are sorted, in buckets that colocate those with a common prefix. A
suffix's longest previous factor then determines whether it starts a duplicate. Hashes are used only
for bucketing; duplicates are found by comparing bytes, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial, reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hazeline.llm.columns import let, unpacked
from hazeline.llm.excerpts import MIN_WINDOW
from hazeline.llm.suffix_buckets import ROW_SCHEMA, SuffixBuckets, RecordBatches
from hazeline.sources.exchange import save_parquet
from hazeline.workspace import make_unique_path, get_shuffle_partitions

SUFFIXES_PER_BUCKET = 4 << 20

_TEXT_KEY = ["doc_id", "version"]
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
# Longer texts are sent to Python workers in overlapping chunks.
_CHUNK_BYTES = 1 << 20
# A bucket overflows at this many bytes per planned suffix, over twice what excerpts usually take.
_BYTES_PER_SUFFIX = 8
# A shuffle stage emits roughly one block per this many bytes of bucket capacity.
_BLOCK_BYTES, _MIN_FAN_OUT = 16 << 10, 32
# Sample size for skew detection. A skewed bucket must hold at least 1 / `_MAX_SKEWED_BUCKETS` of
# the sample, which bounds the number of such buckets.
_SAMPLE_BYTES = 16 << 20
_MAX_SKEWED_BUCKETS = 10_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    text: str = "text",
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Remove each window of `min_bytes` UTF-8 bytes that also occurs under a smaller `doc_id`.

    Adds or replaces `removed`, the maximal byte ranges as `start` and exclusive `end`, and `kept`,
    the remaining bytes. A range boundary may split a character. Comparisons use the original texts,
    so the first occurrence of a passage is kept and all later ones are removed.

    Null text is treated as empty. Rows that share an id are not compared with each other, and
    duplicate rows get identical results. Rows with a null id are excluded from matching and left
    intact. Other columns pass through, and empty input gives empty output. `bucket_suffixes` controls
    per-task memory regardless of text length or duplicate count; it does not affect the result.
    """
    if min_bytes < MIN_WINDOW:
        raise ValueError(
            f"A passage needs at least {MIN_WINDOW} bytes, not {min_bytes}"
        )
    content = F.coalesce(F.col("row")[text].cast("string"), F.lit("")).cast("binary")
    df = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long"))
    df = df.withColumn("content", content).withColumn("version", F.xxhash64("content"))
    doc_stats = df.groupBy("doc_id").agg(
        F.expr("sum(length(content)) AS size"),
        F.expr("min(version) < max(version) AS differs"),
    )
    total_bytes, has_id_conflicts = doc_stats.selectExpr(
        "coalesce(sum(size), 0)", "any(differs)"
    ).first()
    if not has_id_conflicts:
        # Ids already identify the texts, and a constant column compresses away in the shuffle.
        df = df.withColumn("version", F.lit(0).cast("long"))

    spans = _find_repeated_spans(df, total_bytes, min_bytes, bucket_suffixes)
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    spans_by_text = (
        spans.repartition(*_TEXT_KEY)
        .groupBy(*_TEXT_KEY)
        .agg(sorted_spans.alias("spans"))
    )
    merged = spans_by_text.select(*_TEXT_KEY, _merged(F.col("spans")).alias("removed"))
    joined = df.drop("content").join(merged.hint("merge"), _TEXT_KEY, "left")
    deduplicated = let(
        content, lambda original: _remove_spans(original, F.col("removed"))
    )
    return unpacked(
        joined,
        removed=F.coalesce("removed", F.array().cast(_SPANS_SCHEMA)),
        kept=deduplicated,
    )


def _find_repeated_spans(
    df: DataFrame, total_bytes: int, window: int, bucket_suffixes: int
) -> DataFrame:
    """Find spans of duplicate windows. No two share a window, so starts and ends sort the same way."""
    num_tasks = get_shuffle_partitions(df.sparkSession)
    capacity = _BYTES_PER_SUFFIX * bucket_suffixes
    buckets = SuffixBuckets(
        window,
        num_tasks * max(math.ceil(total_bytes / bucket_suffixes / num_tasks), 1),
        capacity,
    )
    texts = df.where(f"doc_id IS NOT NULL AND length(content) >= {window}").drop("row")
    skewed = (
        _crowded(texts, total_bytes, buckets) if total_bytes > bucket_suffixes else ()
    )
    buckets = replace(
        buckets, crowded=skewed, fan_out=max(capacity // _BLOCK_BYTES, _MIN_FAN_OUT)
    )

    def shuffle_and_apply(
        input_df: DataFrame, width: int, handler: Callable[..., RecordBatches]
    ) -> DataFrame:
        """Apply `handler` per bucket range. Spans are hash-partitioned and wide ranges are salted."""

        def process_group(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            return handler(
                key[0].as_py() // num_salts * width,
                (b.select(ROW_SCHEMA.names) for b in batches),
            )

        num_salts = max(num_tasks * width // buckets.count, 1)
        salted_key = (
            f"bucket DIV {width} * {num_salts} + spark_partition_id() % {num_salts}"
        )
        partition_key = F.expr(
            f"int(ifnull({salted_key}, pmod(hash(doc_id, start), {num_tasks})))"
        )
        grouped = (
            input_df.withColumn("place", partition_key)
            .repartitionById(num_tasks, "place")
            .groupBy("place")
        )
        return grouped.applyInArrow(process_group, input_df.schema)

    pending = _chunk_texts(texts, window).mapInArrow(
        buckets.deal, from_arrow_schema(ROW_SCHEMA)
    )
    span_dfs = []
    while not span_dfs or not pending.isEmpty():
        for current_width, next_width in pairwise(buckets.widths):
            pending = shuffle_and_apply(
                pending, current_width, partial(buckets.forward, next_width)
            )
        processed = _materialize_and_release_shuffle(
            shuffle_and_apply(pending, 1, buckets.settle)
        )
        span_dfs.append(
            processed.where("size IS NULL").select(*_TEXT_KEY, "start", "end")
        )
        pending = processed.where("size IS NOT NULL")
    return reduce(DataFrame.union, span_dfs)


def _materialize_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and have Spark clean up its shuffle files immediately.

    Otherwise all suffixes would stay on the executors' disks until the next garbage collection.
    """
    spark = df.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return save_parquet(df, make_unique_path(spark, "repeats"))
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _crowded(
    texts: DataFrame, total_bytes: int, buckets: SuffixBuckets
) -> tuple[int, ...]:
    """Use a sample to find skewed buckets that would overflow with a large share of the corpus."""
    fraction = min(_SAMPLE_BYTES / total_bytes, 1.0)
    sample = _chunk_texts(texts.sample(fraction, seed=0), buckets.window)
    sizes = (
        sample.mapInArrow(buckets.deal, from_arrow_schema(ROW_SCHEMA))
        .groupBy("bucket")
        .sum("size")
    )
    threshold = fraction * max(
        buckets.capacity, _BYTES_PER_SUFFIX * total_bytes / _MAX_SKEWED_BUCKETS
    )
    return tuple(
        row.bucket for row in sizes.where(F.col("sum(size)") > threshold).collect()
    )


def _chunk_texts(texts: DataFrame, window: int) -> DataFrame:
    def split_into_chunks(content: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            chunk = F.substring(content, start + 1, _CHUNK_BYTES + window - 1)
            return F.struct(start.cast("long").alias("start"), chunk.alias("content"))

        starts = F.sequence(F.lit(0), F.length(content) - window, F.lit(_CHUNK_BYTES))
        return F.transform(starts, build_chunk)

    return texts.select(*_TEXT_KEY, F.inline(let(F.col("content"), split_into_chunks)))


def _merged(spans: Column) -> Column:
    """Merge adjacent or overlapping spans in a sorted array."""

    def has_gap_after(i: Column) -> Column:
        return F.coalesce(
            F.get(spans, i)["end"] < F.get(spans, i + 1)["start"], F.lit(True)
        )

    starts = F.filter(spans, lambda _, i: has_gap_after(i - 1))["start"]
    ends = F.filter(spans, lambda _, i: has_gap_after(i))["end"]
    return F.arrays_zip(starts, ends).cast(_SPANS_SCHEMA)


def _remove_spans(content: Column, removed: Column) -> Column:
    def extract_gap(i: Column) -> Column:
        start = F.coalesce(F.get(removed, i - 1)["end"], F.lit(0)).cast("int")
        end = F.coalesce(F.get(removed, i)["start"], F.length(content)).cast("int")
        return F.substring(content, start + 1, end - start).cast("string")

    # Casts between binary and string are lossless, and `array_join` only accepts strings.
    gaps = F.transform(F.sequence(F.lit(0), F.size(removed)), extract_gap)
    return F.when(removed.isNull(), content).otherwise(
        F.array_join(gaps, "").cast("binary")
    )
