"""Compare suffix-array deduplication with brute force. Texts defined here are synthetic."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm.queries import repeated_passages
from hazeline.llm.suffix_buckets import SuffixBuckets
from hazeline.llm.suffix_dedup import remove_repeated_passages
from hazeline.llm.suffixes import longest_previous_factors, sort_suffixes
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    make_dataframe,
    with_conflicting_columns,
)


def reference_removal(rows, min_bytes=50):
    """Yield the removed byte ranges and remaining bytes for each (doc_id, text) row."""
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in contents if row[0] is not None):
        for offset in range(len(data) - min_bytes + 1):
            first_doc_ids.setdefault(data[offset : offset + min_bytes], doc_id)
    for doc_id, data in contents:
        removed_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - min_bytes + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[offset : offset + min_bytes]] < doc_id
            ):
                removed_mask[offset : offset + min_bytes] = True
        ranges = (
            np.flatnonzero(np.diff(np.r_[0, removed_mask, 0])).reshape(-1, 2).tolist()
        )
        yield [*map(tuple, ranges)], np.frombuffer(data, np.uint8)[
            ~removed_mask
        ].tobytes()


def assert_matches_brute_force(spark, rows, min_bytes=50, **options):
    docs = make_dataframe(
        spark,
        "at long, doc_id long, text string",
        ((n, *r) for n, r in enumerate(rows)),
    )
    results = collect_by_id(remove_repeated_passages(docs, min_bytes, **options), "at")
    actual = [(results[i].removed, results[i].kept) for i in range(len(rows))]
    assert actual == list(reference_removal(rows, min_bytes))


def make_overlapping_documents(seed, count):
    """Generate rows in random ID order that mix unique text with excerpts of shared texts."""
    rng = random.Random(seed)
    shared_texts = [generate_prose(1, 120), "é🙂" * 60, "ab" * 200, "\x00" * 300]

    def sample_excerpt():
        source = rng.choice([*shared_texts, generate_prose(rng.random(), 30)])
        return source[
            (start := rng.randrange(len(source))) : start + rng.randint(1, 250)
        ]

    ids = rng.sample(range(-count, count), count)
    return [
        (doc_id << 40, "".join(sample_excerpt() for _ in range(rng.randint(0, 5))))
        for doc_id in ids
    ]


def make_texts_with_common_phrase(count):
    """Generate distinct texts that share a phrase too short to be removed."""
    return [
        f"{generate_prose(n, 4)} as the old saying goes, you know {generate_prose(-n, 4)}"
        for n in range(count)
    ]


@settings(deadline=None)
@given(st.text("ab", min_size=1, max_size=60), st.integers(1, 6), st.integers(1, 5))
def test_longest_previous_factors_match_definition(
    text, min_length, suffixes_per_position
):
    codes = np.array([*text.encode(), *[0] * len(text)])
    suffix_array, lcp = sort_suffixes(
        np.arange(len(text)), lambda start, n: codes[start + n], len(text)
    )
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    factors = longest_previous_factors(
        suffix_array // suffixes_per_position, lcp, min_length
    )
    for start, factor in zip(suffix_array, factors):
        pairs = (
            [text[start:], text[earlier:]]
            for earlier in range(start - start % suffixes_per_position)
        )
        longest = max((len(os.path.commonprefix(pair)) for pair in pairs), default=0)
        assert factor == (longest if longest >= min_length else 0)


@pytest.mark.parametrize(
    ("size", "bucket_suffixes"), [(50, 1 << 20), (16, 1 << 20), (50, 200)]
)
def test_removal_matches_brute_force(spark, size, bucket_suffixes):
    rows = [
        *make_overlapping_documents(size, 150),
        *enumerate(EDGE_CASE_TEXTS * 2, start=1),
    ]
    assert_matches_brute_force(spark, rows, size, bucket_suffixes=bucket_suffixes)


def test_redistributes_suffixes_on_unexpected_bucket_overflow(spark, monkeypatch):
    monkeypatch.setattr("hazeline.llm.suffix_dedup._crowded", lambda *_: ())
    texts = make_texts_with_common_phrase(300)
    rows = [
        *enumerate([*texts, *texts[::3]], start=1),
        *make_overlapping_documents(3, 30),
    ]
    assert_matches_brute_force(spark, rows, bucket_suffixes=400)


def partition_into_buckets(texts, buckets):
    position_columns = [np.arange(len(texts)), *np.zeros((2, len(texts)), int)]
    batch = pa.record_batch(
        [*position_columns, pa.array(texts).cast(pa.binary())], list("ivsc")
    )
    return pa.Table.from_batches(buckets.deal([batch])).filter(pc.field("size") > 0)


def sizes(texts, buckets):
    blocks = partition_into_buckets(texts, buckets)
    return np.bincount(blocks["bucket"], blocks["size"])


def test_multistage_shuffle_limits_fan_out_and_matches_direct_partitioning():
    texts = [generate_prose(seed, 100) for seed in range(50)]
    buckets = SuffixBuckets(50, 700, 1 << 26, fan_out=10)
    blocks = partition_into_buckets(texts, buckets)
    assert buckets.widths == [81, 9, 1] and len(blocks) <= 10
    for width in buckets.widths[1:]:
        rows = filter(len, blocks.to_batches(max_chunksize=1))
        forwarded = [
            b
            for row in rows
            for b in buckets.forward(width, row["bucket"][0].as_py(), [row])
        ]
        blocks = pa.Table.from_batches(filter(len, forwarded))
        assert max(map(len, forwarded)) <= 10
    direct_sizes = sizes(texts, SuffixBuckets(50, 700, 1 << 26))
    np.testing.assert_array_equal(
        np.bincount(blocks["bucket"], blocks["size"]), direct_sizes
    )


def test_splits_skewed_buckets_and_deduplicates_before_shuffle():
    texts = make_texts_with_common_phrase(2000)
    baseline_sizes = sizes(texts, SuffixBuckets(50, 100, 1 << 26))
    skewed_buckets = tuple(np.flatnonzero(baseline_sizes > 3 * baseline_sizes.mean()))
    assert (
        sizes(texts, SuffixBuckets(50, 100, 1 << 26, skewed_buckets))[:100].max()
        < baseline_sizes.max() / 5
    )
    assert sizes(
        [generate_prose(1, 100)] * 2000, SuffixBuckets(50, 100, 1 << 26)
    ).sum() < 5 * len(generate_prose(1, 100))


def test_respects_match_and_document_boundaries(spark):
    a, b, c = (generate_prose(seed, 30)[:50] for seed in range(3))
    texts = [
        a + "|" + b + "|" + c[:25],
        c[25:] + "#" * 30,
        a[:49] + "~",
        a + b,
        c,
        c + "+" + c,
    ]
    results = collect_by_id(remove_repeated_passages(make_documents(spark, texts)))
    removed = [results[doc_id].removed for doc_id in range(len(texts))]
    assert removed == [[], [], [], [(0, 100)], [], [(0, 50), (51, 101)]]


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    first = generate_prose(1, 40)
    second = generate_prose(2, 40)
    rows = [
        (1, first),
        (1, first),
        (2, first + second),
        (2, second + first),
        (2, second + first),
    ]
    rows += [(None, first), (None, None), (2**63 - 1, second), (-(2**63), first[:70])]
    assert_matches_brute_force(spark, [*rows, *[(1, first)] * 20])


def test_handles_long_texts_and_many_duplicates(spark):
    long_text = generate_prose(1, 250_000)
    texts = [
        long_text,
        f"<{long_text}>",
        "z" * 1_500_000,
        "z" * 60,
        *[generate_prose(2, 50)] * 3000,
    ]
    result_df = remove_repeated_passages(make_documents(spark, texts))
    results = collect_by_id(
        result_df.selectExpr("doc_id", "removed", "length(kept) AS left")
    )
    assert len(long_text) > 1 << 20 and results[1].removed == [(1, 1 + len(long_text))]
    remaining_lengths = [results[doc_id].left for doc_id in range(len(texts))]
    assert remaining_lengths == [
        len(long_text),
        2,
        1_500_000,
        0,
        len(texts[4]),
        *[0] * 2999,
    ]


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [generate_prose(1, 20)] * 2),
        "row",
        "version",
        "content",
        "kept",
    )
    result_df = remove_repeated_passages(docs)
    assert result_df.columns == [*docs.columns, "removed"]
    assert collect_by_id(result_df)[1][-3:-1] == ({"k": "content"}, b"")
    assert remove_repeated_passages(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="at least"):
        remove_repeated_passages(docs, min_bytes=5)


def test_query_matches_brute_force(spark, small_tables, small_texts):
    results = collect_by_id(repeated_passages(spark, small_tables))
    rows = small_texts.items()
    for (doc_id, text), (ranges, remaining) in zip(rows, reference_removal(rows)):
        size = len(text.encode())
        expected = (
            size,
            size - len(remaining),
            len(ranges),
            hashlib.sha256(remaining).hexdigest(),
        )
        assert results[doc_id][1:] == expected
    assert len(results) == len(small_texts) and any(
        row.n_spans > 1 for row in results.values()
    )
