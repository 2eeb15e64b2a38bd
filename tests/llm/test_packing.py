"""Test packing against exhaustive search and naive best fit, and chunking against the tokenizer."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from hazeline.llm import queries
from hazeline.llm.batches import WordCache, bounded_slices
from hazeline.llm.bin_plan import best_fit_decreasing, fix_dominant_sets, plan_bins
from hazeline.llm.packing import assemble_sequences, pack_chunks
from hazeline.llm.pieces import PlainWordEncoder, tokenize_and_chunk
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    make_dataframe,
    with_conflicting_columns,
)


def expand_bins(patterns) -> list[list[int]]:
    return [
        [length for length, count in pattern.contents for _ in range(count)]
        for pattern in patterns
        for _ in range(pattern.bins)
    ]


@cache
def fewest_bins(
    items: tuple[int, ...], capacity: int, residuals: tuple[int, ...] = ()
) -> int:
    if not items:
        return len(residuals)
    candidate_bins = enumerate((*residuals, capacity))
    next_states = [
        (*residuals[:i], residual - items[0], *residuals[i + 1 :])
        for i, residual in candidate_bins
    ]
    return min(
        fewest_bins(items[1:], capacity, tuple(sorted(state)))
        for state in next_states
        if min(state) >= 0
    )


@given(st.lists(st.integers(3, 24), max_size=9))
@settings(max_examples=300, deadline=None)
def test_fixing_dominant_sets_preserves_optimality(items):
    fixed_patterns, remainder = fix_dominant_sets(Counter(items), 24)
    remaining_items = tuple(Counter(remainder).elements())
    assert sorted(sum(expand_bins(fixed_patterns), list(remaining_items))) == sorted(
        items
    )
    assert all(sum(contents) <= 24 for contents in expand_bins(fixed_patterns))
    assert len(expand_bins(fixed_patterns)) + fewest_bins(
        remaining_items, 24
    ) == fewest_bins(tuple(items), 24)


def test_finds_dominant_sets_of_up_to_three_items():
    fixed_patterns, remainder = fix_dominant_sets(
        {60: 5, 40: 3, 99: 2, 30: 1, 3: 50}, 100
    )
    assert sorted(expand_bins(fixed_patterns)) == [[60, 40]] * 3 + [[99]] * 2
    assert remainder == {60: 2, 30: 1, 3: 50}
    assert expand_bins(fix_dominant_sets({40: 1, 30: 1, 29: 1}, 100)[0]) == [
        [40, 30, 29]
    ]


@given(st.lists(st.integers(1, 30), max_size=200))
def test_histogram_best_fit_matches_per_item_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        best_load = max((load for load in loads if load + item <= 30), default=None)
        loads.append(
            item + (0 if best_load is None else loads.pop(loads.index(best_load)))
        )
    bins = expand_bins(best_fit_decreasing(Counter(items), 30))
    assert sorted(map(sum, bins)) == sorted(loads) and sorted(sum(bins, [])) == sorted(
        items
    )


def test_plan_stays_compact_for_a_trillion_items():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**12 // length) for length in range(1, 2049)}
    plan = plan_bins(histogram, 2048)
    total_tokens = sum(length * count for length, count in histogram.items())
    assert (
        len(plan) < 3 * 2048
        and sum(pattern.bins for pattern in plan) < 1.02 * total_tokens / 2048
    )


def assert_gapless(rows, capacity: int) -> int:
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity and sorted(end_offsets) == list(
        range(len(end_offsets))
    )
    return len(end_offsets)


def test_packs_each_chunk_once_despite_duplicate_lengths_and_keys(spark):
    rng = random.Random(0)
    rows = [(doc_id, 0, rng.randint(1, 64)) for doc_id in range(2000)]
    rows += [(doc_id, 1, 7) for doc_id in range(2000)] + [
        (None, None, 33),
        (5, 0, 33),
    ] * 20
    chunks_df = make_dataframe(spark, "doc_id long, piece int, length long", rows)
    packed_rows = pack_chunks(
        with_conflicting_columns(chunks_df, "offset", "rank", "row", "salt"), 64
    ).collect()
    assert Counter(row[:3] for row in packed_rows) == Counter(rows) and packed_rows[
        0
    ].rank == {"k": "rank"}
    plan = plan_bins(Counter(length for *_, length in rows), 64)
    assert assert_gapless(packed_rows, 64) == len(expand_bins(plan))


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_chunks(
            make_dataframe(
                spark, "doc_id long, piece int, length long", [(1, 0, length)]
            ),
            64,
        )


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_packed_sequences_preserve_document_tokens(spark, tokenizer_dir, name):
    path = str(tokenizer_dir / name)
    texts = [*EDGE_CASE_TEXTS, "a " * 15, "a " * 16, generate_prose(0, 5000)]
    docs_df = with_conflicting_columns(make_documents(spark, texts), "ids", "length")
    packed_df = pack_chunks(
        tokenize_and_chunk(
            docs_df, path, 16, 0, by_word=name == queries.WORD_TOKENIZER
        ),
        16,
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    restored_ids = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        assert row.start == 16 * row.piece == len(restored_ids[row.doc_id])
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        restored_ids[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    tokenizer = Tokenizer.from_file(path)
    encodings = [
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    ]
    assert restored_ids == {
        doc_id: [*encoding.ids, 0] for doc_id, encoding in enumerate(encodings)
    }


def test_by_word_rejects_whitespace_preserving_tokenizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="white space"):
        tokenize_and_chunk(
            make_documents(spark, []),
            tokenizer_dir / queries.BYTE_TOKENIZER,
            8,
            0,
            by_word=True,
        )


def test_plain_word_encoder_matches_full_tokenizer(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.WORD_TOKENIZER))
    encoder = PlainWordEncoder(tokenizer)
    rng = random.Random(0)
    characters = [*map(chr, range(0x21, 0x310)), *"etaoinshr" * 150]
    suffixes = ["", "", ".", ",", "?", "..", "'s", "<|endoftext|>"]
    assert encoder.verified
    for _ in range(20_000):
        word = "".join(rng.choices(characters, k=rng.randrange(9))) + rng.choice(
            suffixes
        )
        assert (
            encoder.encode(word) == tokenizer.encode(word, add_special_tokens=False).ids
        )


def test_falls_back_to_full_tokenizer_when_it_splits_plain_words(tokenizer_dir):
    extended_tokenizer, splitting_tokenizer = (
        Tokenizer.from_file(str(tokenizer_dir / queries.WORD_TOKENIZER))
        for _ in range(2)
    )
    extended_tokenizer.add_tokens(["haze"])
    splitting_tokenizer.pre_tokenizer = pre_tokenizers.Split("z", "isolated")
    for tokenizer in (extended_tokenizer, splitting_tokenizer):
        encoder = PlainWordEncoder(tokenizer)
        assert not encoder.verified
        assert encoder.encode("hazelnut") == tokenizer.encode("hazelnut").ids


def test_empty_input_returns_empty_layout(spark):
    assert queries.sequence_layout(make_documents(spark, [])).collect() == []


def test_word_cache_returns_correct_values_after_eviction():
    word_cache = WordCache(
        lambda words: pa.array(map(int, words), pa.int64()), limit=500
    )
    rng = random.Random(0)
    for _ in range(20):
        numbers = rng.choices(range(200), k=rng.randrange(100))
        assert (
            word_cache.lookup(pa.array(map(str, numbers), pa.string())).to_pylist()
            == numbers
        )


def test_bounded_slices_cover_entire_batch():
    texts = ["abc", "", "abcd", "x" * 50, "ab", "abcdefgh", "a"]
    batches = [texts[row_slice] for row_slice in bounded_slices(pa.array(texts), 8)]
    assert sum(batches, []) == texts and all(
        len("".join(batch[:-1])) < 8 for batch in batches
    )


def test_query_packs_all_chunks_near_optimally(
    spark, small_tables, small_texts, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in small_texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, chunk in enumerate(np.split(ids, range(2048, len(ids), 2048))):
            expected.append(
                (doc_id, chunk_index, 2048 * chunk_index, len(chunk), zlib.crc32(chunk))
            )
    rows = queries.packed_documents(spark, small_tables).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert assert_gapless(rows, 2048) <= sum(row.length for row in rows) / 2048 + 2
