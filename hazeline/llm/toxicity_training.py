"""Train a toxicity lexicon and the logistic model that converts its hits into a probability."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.columns import let, as_text, shingle_hashes, split_words
from hazeline.llm.fuzzy_lexicon import FuzzyLexicon
from hazeline.llm.toxicity import (
    FEATURES,
    MISSPELLING_WEIGHT,
    ToxicityModel,
    closest_term,
    extract_normalized_words,
    toxicity_features,
)
from hazeline.models.pooled.algebra import invert_positive_definite
from hazeline.workspace import prepare_lookup_table, materialize

_MIN_LOG_LIKELIHOOD_RATIO = 6.0
_PRIOR_EXAMPLES = 2
_SKETCH_HASHES = 8


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    max_examples: int = 100_000,
) -> ToxicityModel:
    """Extend `base_model` using `labels` (`doc_id`, `toxic` 0 or 1) for a subset of `docs`.

    Trains on at most `max_examples` labelled ids, those with the smallest hashes. Null ids and
    labels are ignored, an id with conflicting labels is toxic, and near-duplicates count once.
    Returns `base_model` unless both classes are present. Any word in the examples can be learned,
    so model size is bounded only by their vocabulary.
    """
    examples = _deduplicate_examples(_sample_labelled_docs(docs, labels, max_examples))
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return base_model
    partial_counts = examples.mapInArrow(
        _count_words, "word string, toxic long, clean long"
    )
    totals = (F.sum(name).alias(name) for name in ("toxic", "clean"))
    word_counts = materialize(partial_counts.groupBy("word").agg(*totals))
    terms = _select_discriminative_words(
        word_counts, class_counts[True] / sum(class_counts.values())
    )
    model = _classify_fuzzy_matches(
        replace(base_model, terms={**terms, **base_model.terms}), word_counts
    )
    return replace(model, coefficients=_calibrate(examples, model))


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Downsample first so the top-k below does not collect `max_examples` rows from every task.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 62)) / (1 << 62)
    downsampled = doc_labels.filter(
        sample_key * doc_labels.count() < 2 * max_examples + 100
    )
    sample = downsampled.orderBy(sample_key, "doc_id").limit(max_examples)
    texts = docs.select("doc_id", as_text("text").alias("text"))
    examples = texts.join(F.broadcast(sample), "doc_id")
    return materialize(examples.withColumn("row", F.monotonically_increasing_id()))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep examples for which at least half of the sketched shingles are new to their class.

    Otherwise every rare word in a heavily duplicated toxic text would look like an insult.
    """
    shingles = let(split_words(F.col("text")), lambda words: shingle_hashes(words, 3))
    hashes = F.array_distinct(F.array_append(shingles, F.xxhash64("text")))
    sketch_entries = let(
        F.slice(F.sort_array(hashes), 1, _SKETCH_HASHES),
        lambda sketch: F.transform(
            sketch,
            lambda min_hash: F.struct(
                min_hash.alias("mark"), F.size(sketch).alias("marks")
            ),
        ),
    )
    exploded = examples.select("doc_id", "row", "toxic", F.inline(sketch_entries))
    first_seen = F.min(F.struct("doc_id", "row", "marks")).alias("first")
    novel_counts = (
        exploded.groupBy("mark", "toxic")
        .agg(first_seen)
        .groupBy("first.row", "first.marks")
        .count()
    )
    retained_ids = prepare_lookup_table(
        novel_counts.filter("2 * count >= marks").select("row")
    )
    return examples.join(retained_ids, "row", "semi").select("text", "toxic")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each word's document frequency in the toxic and clean texts of each batch."""
    schema = pa.schema({"word": pa.string(), "toxic": pa.int64(), "clean": pa.int64()})
    for batch in batches:
        total_counts, toxic_counts = Counter(), Counter()
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            words = set(extract_normalized_words(text.as_py()))
            total_counts.update(words)
            if toxic:
                toxic_counts.update(words)
        words = list(total_counts)
        toxic = np.array([toxic_counts.get(word, 0) for word in words], np.int64)
        clean = np.array([total_counts[word] for word in words], np.int64) - toxic
        yield pa.record_batch([words, toxic, clean], schema=schema)


def _select_discriminative_words(
    word_counts: DataFrame, base_rate: float
) -> dict[str, float]:
    """Select words whose toxic rate is significantly above `base_rate`, weighted by the excess."""
    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_rate = toxic / (toxic + clean)
    llr = toxic * F.log(toxic_rate / base_rate)
    llr += F.when(
        clean > 0, clean * F.log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0)
    smoothed_rate = (toxic + _PRIOR_EXAMPLES * base_rate) / (
        toxic + clean + _PRIOR_EXAMPLES
    )
    weight = (smoothed_rate - base_rate) / (1 - base_rate)
    selected = word_counts.filter((weight > 0.5) & (llr >= _MIN_LOG_LIKELIHOOD_RATIO))
    return dict(sorted(selected.select("word", weight**2).collect()))


def _classify_fuzzy_matches(
    model: ToxicityModel, word_counts: DataFrame
) -> ToxicityModel:
    """Classify each term's fuzzy matches as benign words or presumed misspellings.

    Words that recur mostly in clean texts are allowlisted. The remaining words are a proxy for
    unseen ones, so their smoothed toxic rate becomes the term's per-edit multiplier (`trust`).
    """
    terms = list(model.terms)

    @F.arrow_udf("string")
    def find_misspelled_term(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = FuzzyLexicon(terms)
        for words in batches:
            matches = (
                closest_term(lexicon, word)
                for word in words.to_numpy(zero_copy_only=False)
            )
            yield pa.array(
                (m.term if m and m.edits else None for m in matches), pa.string()
            )

    fuzzy_matches = word_counts.withColumn(
        "term", find_misspelled_term.asNondeterministic()("word")
    )
    fuzzy_matches = materialize(fuzzy_matches.filter(F.col("term").isNotNull()))
    is_benign = F.col("clean") > F.greatest("toxic", F.lit(1))
    benign_rows = fuzzy_matches.filter(is_benign).select("word").collect()
    toxic_count = F.sum("toxic")
    total_count = F.sum(F.col("toxic") + F.col("clean"))
    rate = (toxic_count + _PRIOR_EXAMPLES * MISSPELLING_WEIGHT) / (
        total_count + _PRIOR_EXAMPLES
    )
    edit_multipliers = (
        fuzzy_matches.filter(~is_benign)
        .groupBy("term")
        .agg(F.when(rate > 0.5, rate).otherwise(0.0))
    )
    return replace(
        model,
        trust={**model.trust, **dict(edit_multipliers.collect())},
        harmless=model.harmless | {row.word for row in benign_rows},
    )


def _calibrate(examples: DataFrame, model: ToxicityModel) -> tuple[float, ...]:
    """Fit logistic regression on rounded features, L2-regularized towards the current coefficients."""
    features = toxicity_features(examples.sparkSession, model, "text")
    rounded = examples.withColumns(
        {name: F.round(features[name], 1) for name in FEATURES}
    )
    table = np.array(
        sorted(rounded.groupBy(*FEATURES, "toxic").count().collect()), float
    )
    inputs = np.c_[np.ones(len(table)), table[:, :-2]]
    labels = table[:, -2]
    count = table[:, -1]
    prior = np.array(model.coefficients)

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            count @ (np.logaddexp(0, logits) - labels * logits)
            + sum((weights - prior) ** 2) / 2
        )

    weights = prior
    while True:
        probs = np.exp(-np.logaddexp(0, -inputs @ weights))
        gradient = inputs.T @ (count * (probs - labels)) + weights - prior
        hessian = (inputs.T * count * probs * (1 - probs)) @ inputs + np.eye(len(prior))
        step = invert_positive_definite(hessian) @ gradient
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            return tuple(weights.tolist())
