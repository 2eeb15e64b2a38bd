"""SimHash near-duplicate detection, using a segment-popcount embedding to find candidates.

A fingerprint is split into 32 two-bit segments, whose popcounts are the coordinates of a point.
Flipping one bit changes one coordinate by one, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints.

Points within distance d differ on at most d axes. With the axes divided into g groups, they
therefore share a unit cell in one of the grids that omit d groups. The range join compares
points only within these cells, then verifies candidate pairs against the actual fingerprints.
Oversized cells are first subdivided by finer grids to avoid pairwise comparison of large groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hazeline.llm.bloom_cascade import BloomFilter
from hazeline.llm.columns import salt_column, as_text
from hazeline.llm.components import DisjointSets, connected_components
from hazeline.operators.skew import join_lookup
from hazeline.workspace import materialize, repartition_by_keys

HASH_SEED = 42
NUM_AXES = 32
MAX_CELL_POINTS = 1024
# A Bloom filter of this many ids takes about 1 MB.
MAX_FILTER_IDS = 1_000_000

_LOW_BITS = 0x5555555555555555
_COORDINATE_COLLISION_PROBABILITY = 3 / 8
_COMPARISONS_PER_SHUFFLED_ROW = 100
_VOTE_BATCH_SIZE = 65_536


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of the full text as a long.

    Words are split on ASCII whitespace, with A-Z lowercased. Every shingle, including duplicates,
    is hashed with XXH64, and a bit is set if it is set in over half of the hashes. A text shorter
    than `shingle_words` is treated as one shingle; null and blank texts have fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _compute_fingerprint(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.fromiter(fingerprints, np.int64, len(texts)))

    return compute_fingerprints(as_text(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, the hex `fingerprint` and `component_id` for each (`doc_id`, `text`) row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and
    `component_id` is the smallest id in the connected component. Null and empty texts have
    fingerprint zero and are matched normally. Duplicate rows are preserved. Null ids are grouped
    but ignored in the minimum, so `component_id` is null only if all ids in the group are null.
    Other columns are ignored, and empty input stays empty.
    """
    fingerprints_df = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    return _with_group_minimum(fingerprints_df, "doc_id", max_distance).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("minimum").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    filter_ids: int = MAX_FILTER_IDS,
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one row per near-duplicate group.

    The smallest `doc_id` is kept, with nulls ordered last. Rows with the same id and text are
    reduced to one. All columns are returned unchanged.

    A Bloom filter of the ids with rows to drop lets all other rows skip the shuffle; only its
    matches go through the exact join. If it would exceed `filter_ids` ids, all rows are joined.
    """
    dedup_key = F.struct(
        F.col("doc_id").isNull().alias("nameless"),
        "doc_id",
        F.xxhash64(as_text("text")).alias("digest"),
    ).alias("identity")
    fingerprints_df = materialize(
        docs.select(dedup_key, simhash("text", shingle_words).alias("fingerprint"))
    )
    grouped_df = _with_group_minimum(fingerprints_df, "identity", max_distance)
    duplicates_df = materialize(
        grouped_df.groupBy("identity")
        .agg(
            F.count("*").alias("copies"), F.expr("bool_or(identity = minimum) AS stays")
        )
        .filter("copies > 1 OR NOT stays")
    )
    is_candidate = F.lit(True)
    key_count = duplicates_df.count()
    if key_count == 0:
        return docs
    if key_count <= filter_ids:
        ids_df = duplicates_df.selectExpr("identity.doc_id AS key")
        is_candidate = BloomFilter.of(ids_df, key_count, key_count, HASH_SEED).accepts(
            F.col("doc_id")
        )
    candidates_df = docs.filter(is_candidate).select(
        dedup_key, F.struct("*").alias("row")
    )
    drop_keys_df = duplicates_df.filter("NOT stays").select("identity").hint("merge")
    retained_df = (
        candidates_df.dropDuplicates(["identity"])
        .join(drop_keys_df, "identity", "anti")
        .select("row.*")
    )
    return docs.filter(~is_candidate).union(retained_df)


def find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    max_distance: int = 3,
    max_cell_points: int = MAX_CELL_POINTS,
) -> DataFrame:
    """Return edges (`left`, `right`) connecting all distinct `fingerprint`s within `max_distance`.

    Each searched cell has at most `max_cell_points` points. Tasks emit a spanning forest of the
    pairs they verify, so a dense group produces at most one edge per member and cell.
    """
    if not 1 <= 2**max_distance <= max_cell_points:
        raise ValueError(
            f"max_distance must be from 0 to {max_cell_points.bit_length() - 1}"
        )
    point = _segment_counts(F.col("fingerprint"))
    grids = F.lit(choose_grid_masks(fingerprints_df.count(), max_distance)).cast(
        "array<long>"
    )
    root_cell_df = fingerprints_df.select(
        "fingerprint", F.lit(0).alias("cell"), grids.alias("grids")
    )
    cells_df = _split_oversized_cells(
        _subdivide_cells(root_cell_df, point), max_distance, max_cell_points
    )
    members = F.collect_list(F.struct("fingerprint", point.alias("point"))).alias(
        "members"
    )
    candidates_df = (
        repartition_by_keys(cells_df, "cell")
        .groupBy("cell")
        .agg(members)
        .filter(F.size("members") > 1)
    )
    find_edges = partial(_find_edges_within_cells, max_distance=max_distance)
    return candidates_df.select("members").mapInArrow(
        find_edges, "left long, right long"
    )


def choose_grid_masks(num_points: int, max_distance: int) -> list[int]:
    """Return each grid's axes as a signed bitmask over a point.

    More axis groups mean more grids with sparser cells. Every choice finds the same pairs, so this
    picks the one with the lowest estimated cost for `num_points`.
    """

    def estimate_cost(num_groups: int) -> float:
        neighbors = num_points * _COORDINATE_COLLISION_PROBABILITY ** (
            NUM_AXES * (num_groups - max_distance) / num_groups
        )
        return comb(num_groups, max_distance) * (
            _COMPARISONS_PER_SHUFFLED_ROW + neighbors / 2
        )

    num_groups = min(range(max_distance + 1, NUM_AXES + 1), key=estimate_cost)
    group_masks = [
        sum(3 << 2 * axis for axis in range(group, NUM_AXES, num_groups))
        for group in range(num_groups)
    ]
    grid_masks = [
        sum(subset) for subset in combinations(group_masks, num_groups - max_distance)
    ]
    return np.array(grid_masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    num_shingles = len(words) - shingle_size + 1
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, num_shingles, _VOTE_BATCH_SIZE):
        batch = np.fromiter(islice(hashes, _VOTE_BATCH_SIZE), np.uint64)
        bit_counts += (
            np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32)
        )
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0]


def _segment_counts(fingerprint: Column) -> Column:
    """Encode segment popcounts in unary (00, 01, 11), so XOR and popcount give Manhattan distance."""
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _subdivide_cells(df: DataFrame, point: Column) -> DataFrame:
    """Assign each row to a subcell of its current cell, once for each of its `grids`."""
    cell = F.xxhash64("cell", "grid", point.bitwiseAND(F.col("grid"))).alias("cell")
    return df.withColumn("grid", F.explode("grids")).select(cell, "fingerprint")


def _split_oversized_cells(
    df: DataFrame, max_distance: int, max_cell_points: int
) -> DataFrame:
    """Recursively split cells larger than `max_cell_points`, keeping near-duplicate pairs together.

    The new axes are the individual bits that vary within a cell, assigned round-robin to
    `max_distance` + 1 grids. Members are distinct, so such bits exist, and each step makes some of
    them constant.
    """
    grids_sql = f"""transform(sequence(0, {max_distance}), grid -> aggregate(
        filter(bits, (bit, at) -> at % {max_distance + 1} = grid),
        0L, (mask, bit) -> mask | shiftleft(1L, bit))) AS grids"""
    bits_sql = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1) AS bits"
    varying_bits = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
    cell_sizes_df = df.groupBy("cell").agg(F.count("*").alias("points"), varying_bits)
    oversized_df = cell_sizes_df.filter(F.col("points") > max_cell_points).selectExpr(
        "cell", bits_sql
    )
    oversized_df = materialize(oversized_df.selectExpr("cell", grids_sql))
    if not (oversized_count := oversized_df.count()):
        return df
    joined_df = join_lookup(
        df, oversized_df, ["cell"], "fingerprint", "left", oversized_count
    )
    subdivided_df = materialize(_subdivide_cells(joined_df, F.col("fingerprint")))
    within_limit_df = joined_df.filter("grids IS NULL").drop("grids")
    return within_limit_df.unionByName(
        _split_oversized_cells(subdivided_df, max_distance, max_cell_points)
    )


def _find_edges_within_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = batch.column(0)
        fingerprints, points = (
            field.to_numpy().view(np.uint64) for field in cells.flatten().flatten()
        )
        cell_sizes = cells.value_lengths().to_numpy()
        cell_end = np.repeat(np.cumsum(cell_sizes), cell_sizes)
        unique_fingerprints, node_ids = np.unique(
            fingerprints.view(np.int64), return_inverse=True
        )
        union_find = DisjointSets(len(unique_fingerprints))
        rows = np.arange(len(fingerprints))
        for offset in range(1, cell_sizes.max(initial=0)):
            rows = rows[rows + offset < cell_end[rows]]
            candidates = rows[
                np.bitwise_count(points[rows] ^ points[rows + offset]) <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + offset]
                )
                <= max_distance
            ]
            union_find.unite(node_ids[matches], node_ids[matches + offset])
        roots = unique_fingerprints[
            union_find.roots(np.arange(len(unique_fingerprints)))
        ]
        is_leaf = roots != unique_fingerprints
        yield pa.record_batch(
            {"left": unique_fingerprints[is_leaf], "right": roots[is_leaf]}
        )


def _with_group_minimum(
    fingerprints_df: DataFrame, value_col: str, max_distance: int
) -> DataFrame:
    """Add `minimum`, the smallest value of `value_col` in each row's near-duplicate group.

    Fingerprints are deduplicated before the search, and both joins back to the rows are salted.
    """
    spark = fingerprints_df.sparkSession
    salted_df = fingerprints_df.withColumn("salt", salt_column(spark, value_col))
    distinct_df = materialize(
        salted_df.groupBy("fingerprint").agg(
            F.min(value_col).alias("least"), F.collect_set("salt").alias("salts")
        )
    )
    components_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance)
    )
    with_root_df = (
        distinct_df.join(
            components_df.hint("merge"), F.col("fingerprint") == F.col("node"), "left"
        )
        .withColumn("root", F.coalesce("root", "fingerprint"))
        .withColumn("share", salt_column(spark, "fingerprint"))
    )
    group_min_df = with_root_df.groupBy("root").agg(
        F.min("least").alias("minimum"),
        F.explode(F.collect_set("share")).alias("share"),
    )
    labels_df = with_root_df.join(group_min_df.hint("merge"), ["root", "share"]).select(
        "fingerprint", "minimum", F.explode("salts").alias("salt")
    )
    return salted_df.join(labels_df.hint("merge"), ["fingerprint", "salt"])
