"""Quality filtering: a document must pass two fixed checks and not be an outlier in its group.

The feature distribution is estimated robustly per language and source, so low-quality text does
not inflate the thresholds meant to catch it. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.columns import WHITE_SPACE, let, as_text, shingle_hashes, split_words
from hazeline.llm.mcd import RobustCovariance, chi_square_quantile
from hazeline.operators.skew import join_lookup
from hazeline.workspace import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
GROUP_COLUMNS = ("lang", "source")
CONFIDENCE = 0.9999

# Maps each feature expression to its smallest meaningful deviation.
# The smoothing constants keep a single symbol or line from dominating a short text.
FEATURES = {
    "ln((word_chars + 50) / (n_words + 10))": 0.07,
    "sqrt(n_symbols / (n_words + 20))": 0.07,
    "sqrt(n_capitals / (word_chars + 100))": 0.07,
    "sqrt(n_dup_lines / (n_lines + 4))": 0.15,
    "sqrt(n_repeat_words / (n_words + 20))": 0.15,
    "n_stutters / (n_words + 10)": 0.04,
}


def evaluate_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = GROUP_COLUMNS,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return each row's `doc_id`, `text_statistics` fields, `base_failed`, `distance` and `kept`.

    A text fails the base checks if it has fewer than 10 words (including null or empty text) or
    over 20% of its words are in repeated passages; its `distance` is null. Other texts are kept if
    their Mahalanobis distance from the group estimate is within the chi-square quantile at
    `confidence`. A null language or source is a regular grouping value. Groups with at most three
    distinct texts are too small for outlier detection and keep all that pass the base checks.
    Duplicate rows get identical results, other columns are ignored, and empty input stays empty.
    """
    evaluated_df = _with_quality_verdict(docs, F.col("doc_id"), group_cols, confidence)
    doc_id = F.col("carried").alias("doc_id")
    return evaluated_df.select(
        doc_id, "statistics.*", "base_failed", "distance", "kept"
    )


def drop_low_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = GROUP_COLUMNS,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality` unchanged, computing statistics only once."""
    return (
        _with_quality_verdict(docs, F.struct("*"), group_cols, confidence)
        .filter("kept")
        .select("carried.*")
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over the full text, with words split on ASCII whitespace.

    - `n_words`: words.
    - `word_chars`: code points in those words.
    - `n_symbols`: occurrences of the characters ``#*$%&|<>``.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in a five-word shingle that occurs more than once.
    - `n_lines`: non-blank lines.
    - `n_capitals`: uppercase letters.
    - `n_stutters`: words equal to the preceding word.
    """

    def compute_counts(parts: Column) -> Column:
        text = parts["text"]
        words = parts["words"]
        lines = parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(
                shingle_hashes(words, REPEAT_WINDOW), _count_words_in_repeats
            ),
            "n_lines": F.size(lines),
            "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def split_text(text: Column) -> Column:
        lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
        )
        return F.struct(
            text.alias("text"), split_words(text).alias("words"), lines.alias("lines")
        )

    return let(let(as_text(text), split_text), compute_counts)


def _count_words_in_repeats(hashes: Column) -> Column:
    """Count the words covered by shingles that occur more than once.

    Sorting by hash makes duplicates adjacent. Each duplicate shingle counts words only up to the
    start of the next one, so overlaps are not double-counted.
    """

    def find_duplicate_starts(shingles: Column) -> Column:
        def is_duplicate(shingle: Column, i: Column) -> Column:
            previous = F.get(shingles, i - 1)
            following = F.get(shingles, i + 1)
            return (previous["hash"] == shingle["hash"]) | (
                following["hash"] == shingle["hash"]
            )

        return F.sort_array(F.filter(shingles, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, x: acc + x)

    shingles = F.transform(
        hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(shingles), find_duplicate_starts), count_covered_words)
    )


def _with_quality_verdict(
    docs: DataFrame,
    passthrough_col: Column,
    group_cols: Sequence[str],
    confidence: float,
) -> DataFrame:
    group_key = F.xxhash64(F.to_json(F.struct(F.lit(0), *group_cols)))
    stats_df = materialize(
        docs.select(
            passthrough_col.alias("carried"),
            group_key.alias("group"),
            text_statistics("text").alias("statistics"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    features_df = stats_df.select("*", "statistics.*").selectExpr(
        *stats_df.columns,
        f"{base_failed_sql} AS base_failed",
        f"array({', '.join(FEATURES)}) AS vector",
    )
    covariance = RobustCovariance(list(FEATURES.values()))
    estimates_df = covariance.fit(features_df.filter("NOT base_failed"))
    distance = F.when(~F.col("base_failed"), F.sqrt(covariance.squared_distance()))
    threshold = chi_square_quantile(confidence, len(FEATURES)) ** 0.5
    return (
        join_lookup(features_df, estimates_df, ["group"], "row", "left")
        .withColumn("distance", distance)
        .withColumn("kept", F.coalesce(F.col("distance") <= threshold, F.lit(False)))
    )
