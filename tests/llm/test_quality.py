"""Compare text statistics with a Python reference and robust covariance with NumPy."""

import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazeline.llm import queries
from hazeline.llm.mcd import RobustCovariance, chi_square_quantile
from hazeline.llm.quality import (
    FEATURES,
    drop_low_quality,
    evaluate_quality,
    text_statistics,
)
from hazeline.workspace import BROADCAST_ROWS_SETTING
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    collect_by_id,
    make_documents,
    generate_prose,
    make_dataframe,
    with_conflicting_columns,
)


def counts_by_hand(text: str | None) -> tuple[int, ...]:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text := text or "")
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_match_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", "#é\r\n"], k=n))
        for n in range(120)
    ]
    long_text = generate_prose(0, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a " * 6,
        "a bc d e f ab c d e f",
        f"{long_text}\n{long_text[:500]}",
    ]
    stats_df = make_documents(spark, texts).select(text_statistics("text"))
    assert_native_plan(stats_df)
    assert [row[0][:5] for row in stats_df.collect()] == list(
        map(counts_by_hand, texts)
    )


def test_counts_consecutive_repeated_words(spark):
    texts = [None, "a", "a b a", "a a\na b b A"]
    stats_df = make_documents(spark, texts).select(text_statistics("text"))
    assert [row[0].n_stutters for row in stats_df.collect()] == [0, 0, 0, 3]


def test_chi_square_quantiles_approximate_tabulated_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.378, rel=0.01)
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.515, rel=0.02)


def reference_concentration_steps(
    points: np.ndarray, support: np.ndarray
) -> np.ndarray:
    """Return the 75% of `points` that exact concentration steps converge to from `support`."""
    for _ in range(100):
        centered = points - support.mean(axis=0)
        squared_distances = (
            (centered @ np.linalg.pinv(np.cov(support.T))) * centered
        ).sum(axis=1)
        support = points[np.argsort(squared_distances)[: len(points) * 3 // 4]]
    return support


@pytest.mark.parametrize("broadcast_rows", [1000, -1])
def test_group_estimates_are_robust_to_20_percent_outliers(
    spark, setting, broadcast_rows
):
    setting(BROADCAST_ROWS_SETTING, broadcast_rows)
    rng = np.random.default_rng(0)
    true_covariance = np.array([[1, 0.9], [0.9, 1]])
    inliers = rng.multivariate_normal([0, 0], true_covariance, (2, 1600))
    outliers = rng.normal([2, -2], 0.1, (2, 400, 2))
    groups = np.concatenate([inliers, outliers], axis=1) + [[[0, 0]], [[50, 0]]]
    rows = [
        (group_id, point.tolist())
        for group_id, points in enumerate(groups)
        for point in points
    ]
    vectors = make_dataframe(
        spark, "group long, vector array<double>", rows + rows[-1:] * 5000
    )
    for group_id, estimate in collect_by_id(
        RobustCovariance([1e-3] * 2).fit(vectors), "group"
    ).items():
        support = reference_concentration_steps(
            groups[group_id], groups[group_id][:1600]
        )
        covariance = np.linalg.pinv(np.reshape(estimate.precision, (2, 2)))
        np.testing.assert_allclose(estimate.center, support.mean(axis=0), atol=0.02)
        # Consistency correction: the central 75% of a 2D normal has 0.538 of the full variance.
        np.testing.assert_allclose(covariance, np.cov(support.T) / 0.538, rtol=0.03)
        assert estimate.log_det == pytest.approx(np.linalg.slogdet(covariance)[1])


def test_quality_is_evaluated_per_language_and_source(spark):
    def generate_compound_text(seed: int) -> str:
        return re.sub(r"(\S+) (\S+) (\S+) ", r"\1\2\3", generate_prose(seed, 800))

    # Deliberately corrupted texts.
    corrupted = [
        generate_prose(1, 200).upper(),
        generate_prose(2, 200).replace(" ", " | "),
        generate_compound_text(3),
    ]
    corrupted.append(re.sub(r"\S+", r"\g<0> \g<0> \g<0>", generate_prose(8, 10)))
    at_repetition_limit = f"a b c d e {generate_prose(4, 40)} a b c d e"
    clean = [generate_prose(seed, 10 + seed**2) for seed in range(60)] + [
        at_repetition_limit
    ]
    failing = [
        None,
        "",
        generate_prose(5, 9),
        f"a b c d e {generate_prose(4, 39)} a b c d e",
    ]
    rows = [
        *((text, "en", "web", True) for text in clean + clean[:2]),
        *(
            (text, "en", "web", False)
            for text in corrupted + corrupted[:1] * 100 + failing
        ),
        *((generate_compound_text(seed), None, "web", True) for seed in range(20)),
        (generate_prose(6, 200), None, "web", False),
        (generate_prose(7, 200).upper(), "web", None, True),
    ]
    docs = make_dataframe(
        spark, "text string, lang string, source string, good boolean", rows
    )
    docs = with_conflicting_columns(
        docs.withColumn("doc_id", F.lit(None)), "group", "kept", "row", "vector"
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(row.text for row in filtered_df.collect()) == sorted(
        row[0] for row in rows if row[3]
    )


def vector_by_hand(text: str) -> list[float]:
    words, lines = text.split(), text.split("\n")
    word_count, chars, symbols, dup_lines, repeated = counts_by_hand(text)
    uppercase = sum(map(str.isupper, text))
    adjacent_repeats = sum(map(str.__eq__, words, words[1:]))
    ratios = (
        symbols / (word_count + 20),
        uppercase / (chars + 100),
        dup_lines / (len(lines) + 4),
    )
    sqrt_ratios = np.sqrt([*ratios, repeated / (word_count + 20)])
    return [
        np.log((chars + 50) / (word_count + 10)),
        *sqrt_ratios,
        adjacent_repeats / (word_count + 10),
    ]


def test_distances_match_reference_and_small_groups_are_retained(spark):
    # Some texts are deliberately corrupted to varying degrees.
    symbol_counts = [n % 3 + 99 * (n % 20 == 7) for n in range(120)]
    texts = [
        generate_prose(n, 30 + 3 * n).replace(" ", " # ", count)
        for n, count in enumerate(symbol_counts)
    ]
    small_group = [
        generate_prose(1, 99),
        generate_prose(2, 99),
        generate_prose(3, 99).upper(),
    ]
    docs = make_documents(spark, texts + small_group).withColumn(
        "source", F.col("doc_id") < len(texts)
    )
    results = evaluate_quality(docs).toPandas().sort_values("doc_id")

    points = support = np.array([*map(vector_by_hand, texts)])
    for _ in range(20):
        # Consistency correction: the central 75% of a 6D normal has 0.734 of the full variance.
        covariance = np.cov(support.T, ddof=0) / 0.734 + np.diag(
            np.square([*FEATURES.values()])
        )
        centered = points - support.mean(axis=0)
        squared_distances = ((centered @ np.linalg.pinv(covariance)) * centered).sum(
            axis=1
        )
        support = points[np.argsort(squared_distances)[:90]]
    np.testing.assert_allclose(
        results.distance[: len(texts)], squared_distances**0.5, rtol=0.05, atol=0.15
    )
    # 27.856 is the tabulated 0.9999 chi-square quantile for six degrees of freedom.
    assert (
        list(results.kept) == [*(squared_distances <= 27.856), *[True] * 3]
        and sum(~results.kept) == 6
    )


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_handles_no_valid_documents(spark, texts):
    result_df = evaluate_quality(make_documents(spark, texts)).select(
        "base_failed", "distance", "kept"
    )
    assert result_df.collect() == [(True, None, False)] * len(texts)


def test_query_counts_are_exact_and_verdicts_agree_with_labels(spark, small_tables):
    data_dir = Path(small_tables).with_name("sf0.01")
    results = collect_by_id(queries.quality_verdicts(spark, str(data_dir)))
    docs = collect_by_id(spark.read.parquet(f"{data_dir}/documents.parquet"))
    assert results.keys() == docs.keys()
    for doc_id, row in results.items():
        assert row[1:6] == counts_by_hand(docs[doc_id].text)
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = collect_by_id(spark.read.parquet(f"{data_dir}/labels.parquet"))
    outcomes = [
        (labels[doc_id].quality, results[doc_id].kept)
        for doc_id in labels
        if not results[doc_id].base_failed
    ]
    good_kept, good_dropped, bad_dropped, bad_kept = map(
        outcomes.count, [(1, 1), (1, 0), (0, 0), (0, 1)]
    )
    assert (
        good_kept / (good_kept + good_dropped) > 0.99
        and bad_dropped / (bad_dropped + bad_kept) > 0.75
    )
