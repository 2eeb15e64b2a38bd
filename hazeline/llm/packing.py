"""Pack document chunks into as few fixed-capacity training sequences as possible.

Chunks of equal length are interchangeable, so bin packing is planned once from the corpus's length
histogram. Each chunk is then assigned a position by its rank among chunks of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.bin_plan import BinPattern, plan_bins
from hazeline.llm.columns import salt_column, unpacked
from hazeline.workspace import materialize

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "copies",
    "first_bin",
    "first_offset",
)


def pack_chunks(
    chunks_df: DataFrame, capacity: int, key_cols: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add or replace `sequence_id` and `offset` by packing chunks on their `length` column.

    Sequences are numbered from 0 and filled without gaps. Equal-length chunks are ordered by a hash
    of `key_cols`; rows with null or duplicate keys still get distinct positions. Other columns are
    preserved, and empty input gives empty output. Raises `ValueError` if any length is null or
    outside the range 1 to `capacity`.

    Only the histogram (at most `capacity` rows) is collected to the driver. The broadcast plan has
    a few patterns per distinct length, regardless of the number of chunks.
    """
    spark = chunks_df.sparkSession
    salted_df = materialize(
        chunks_df.select(
            F.when(F.col("length").between(1, capacity), F.col("length")).alias(
                "length"
            ),
            salt_column(spark, *key_cols).alias("salt"),
            F.struct(*key_cols).alias("key"),
            F.struct("*").alias("row"),
        )
    )
    bucket_counts_df = materialize(salted_df.groupBy("length", "salt").count())
    histogram = dict(bucket_counts_df.groupBy("length").sum("count").collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slot_array = np.array(list(_iter_slots(plan_bins(histogram, capacity))), np.int64)
    columns = list(slot_array.reshape(-1, len(_SLOT_COLUMNS)).T)
    slots_df = spark.createDataFrame(pa.table(columns, _SLOT_COLUMNS))

    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    return unpacked(
        _rank_within_length(salted_df, bucket_counts_df).join(
            F.broadcast(slots_df), join_condition
        ),
        sequence_id=F.expr("first_bin + (rank - first_rank) DIV copies"),
        offset=F.expr("first_offset + (rank - first_rank) % copies * length"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per sequence with `ids`, `doc_ids` and `offsets`.

    Group size is bounded because a sequence never holds more token IDs than its capacity.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _rank_within_length(salted_df: DataFrame, bucket_counts_df: DataFrame) -> DataFrame:
    """Rank chunks from 0 within each length, using salt buckets to avoid partition skew."""
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    offsets_df = bucket_counts_df.select("length", "salt", rank_offset.alias("earlier"))
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("key")
    )
    joined_df = salted_df.join(offsets_df.hint("merge"), ["length", "salt"])
    return joined_df.withColumn("rank", F.col("earlier") + rank_in_bucket - 1)


def _iter_slots(patterns: Iterable[BinPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and starting bin and offset for each length in each pattern."""
    next_rank: Counter[int] = Counter()
    first_bin = 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.contents:
            first_rank = next_rank[length]
            next_rank[length] += copies * pattern.bins
            yield length, first_rank, next_rank[length], copies, first_bin, offset
            offset += length * copies
        first_bin += pattern.bins
