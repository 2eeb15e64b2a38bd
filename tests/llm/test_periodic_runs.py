"""Compare periodic runs and the LCE index with brute force. All texts here are synthetic."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm.difference_cover import COVER, MODULUS, LongestCommonExtensionIndex
from hazeline.llm.periodic_runs import find_periodic_runs
from hazeline.llm.queries import run_report
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    make_dataframe,
    with_conflicting_columns,
)


def words_in(text):
    return [word.decode() for word in (text or "").encode().split()]


def reference_runs(words, min_words=6, min_repeats=4):
    """Find all maximal runs by brute force, reporting each with its smallest period."""
    codes = np.unique(words, return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(np.r_[0, codes[period:] == codes[:-period], 0])
        )
        for start, stop in boundaries.reshape(-1, 2).tolist():
            if stop + period - start >= max(min_words, min_repeats * period):
                run = words[start : stop + period]
                if not any(run[shift:] == run[:-shift] for shift in range(1, period)):
                    runs.append((start, len(run), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_collapse(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def reference_report(words):
    runs = reference_runs(words)
    longest = min(runs, key=lambda run: -run[1], default=None)
    run_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    texts = "".join("{},{},{}\n".format(*run) for run in runs), reference_collapse(
        words, runs
    )
    return (
        len(runs),
        *run_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def generate_nested_repeats(rng, depth=3):
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 2))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (unit * 6)[: rng.randint(1, 6 * len(unit))]


def test_difference_cover_generates_all_residues():
    assert {(a - b) % MODULUS for a in COVER for b in COVER} == set(range(MODULUS))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.integers(0, 2), min_size=2, max_size=30),
    st.integers(1, 8),
    st.integers(0, 999),
)
def test_longest_common_extensions_match_direct_comparison(
    unit, repeats, mutation_index
):
    words = np.array(unit * repeats, np.int32)
    words[mutation_index % len(words)] = 1
    expected = np.zeros((len(words) + 1,) * 2, int)
    for i in reversed(range(len(words))):
        expected[i, :-1] = (words[i] == words) * (expected[i + 1, 1:] + 1)
    left, right = np.nonzero(~np.eye(len(words), dtype=bool))
    np.testing.assert_array_equal(
        LongestCommonExtensionIndex(words)(left, right), expected[left, right]
    )


@pytest.mark.parametrize(("min_words", "min_repeats"), [(6, 4), (2, 2), (25, 3)])
def test_runs_match_brute_force(spark, min_words, min_repeats):
    rng = random.Random(min_words)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_nested_repeats(rng)) for _ in range(300)),
        "a a a",
        "a a a",
    ]
    results = collect_by_id(
        find_periodic_runs(make_documents(spark, texts), min_words, min_repeats)
    )
    for doc_id, words in enumerate(map(words_in, texts)):
        runs = reference_runs(words, min_words, min_repeats)
        assert [tuple(run) for run in results[doc_id].runs] == runs
        assert results[doc_id].collapsed == reference_collapse(words, runs)


def test_report_matches_brute_force(spark, small_texts):
    tied_runs = "x " * 8 + "y z " * 4
    texts = [
        *small_texts.values(),
        *EDGE_CASE_TEXTS,
        tied_runs,
        "ha\tha\nha\x0bha\x0cha\r\n ha Ha",
    ]
    report = collect_by_id(run_report(make_documents(spark, texts)))
    assert [report[doc_id][1:] for doc_id in sorted(report)] == [
        reference_report(words_in(t)) for t in texts
    ]


def test_handles_long_texts_and_long_periods(spark):
    unit = generate_prose(1, 50_000).split()
    texts = [" ".join(["first", *unit * 4, *unit[:7], "last"]), "la " * 500_000]
    results = collect_by_id(
        find_periodic_runs(make_documents(spark, texts)).drop("text")
    )
    assert (1, 200_007, 50_000) in results[0].runs
    assert (results[1].runs, results[1].collapsed) == ([(0, 500_000, 1)], "la")


def test_preserves_input_rows_and_columns(spark):
    df = make_dataframe(spark, "doc_id long, text string", [(None, "o " * 6)] * 2)
    docs = with_conflicting_columns(df, "row", "found", "runs")
    result_df = find_periodic_runs(docs)
    assert result_df.columns == [*docs.columns, "collapsed"]
    assert [(row.found, row.collapsed) for row in result_df.collect()] == [
        ({"k": "found"}, "o")
    ] * 2
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert run_report(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="twice"):
        find_periodic_runs(docs, min_repeats=1)
