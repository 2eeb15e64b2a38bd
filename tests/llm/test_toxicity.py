"""Tests for toxicity scoring. The insulting words and sentences are synthetic test data."""

import math
import random
import time
import zlib
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazeline.llm import fuzzy_lexicon, queries
from hazeline.llm.fuzzy_lexicon import FuzzyLexicon, allowed_edits
from hazeline.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from hazeline.llm.toxicity_training import fit_toxicity
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    make_dataframe,
    with_conflicting_columns,
)


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    costs = [edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1]
    if len(a) > 1 and a[:2] == b[1::-1]:
        costs.append(edit_distance(a[2:], b[2:]) + 1)
    return min(*costs, edit_distance(a[1:], b[1:]) + (a[0] != b[0]))


WORDS = st.lists(st.text("ab", min_size=1, max_size=11), min_size=1, max_size=25)


@given(WORDS, WORDS)
@settings(deadline=None)
def test_automaton_matches_reference_edit_distance(terms, words):
    lexicon = FuzzyLexicon(terms)
    for word in words:
        candidates = ((edit_distance(word, term), term) for term in terms)
        matches = (match for match in candidates if match[0] <= allowed_edits(match[1]))
        assert lexicon.match(word) == min(matches, default=None)


def test_matches_are_correct_after_state_cache_eviction(monkeypatch):
    monkeypatch.setattr(fuzzy_lexicon, "_MAX_TRANSITIONS", 3)
    lexicon = FuzzyLexicon(["stupid", "moron"])
    matches = [lexicon.match(word) for word in ("stuipd", "moron", "morning", "stupd")]
    assert matches == [(1, "stupid"), (0, "moron"), None, (1, "stupid")]


def scores(spark, texts, model=ToxicityModel()) -> list[float]:
    return [
        row.score
        for row in score_toxicity(make_documents(spark, texts), model).collect()
    ]


def test_flags_obfuscated_insults_but_not_similar_benign_words(spark):
    obfuscated = "IDIOT!!! 1d10t idoit stuuuupid st*pid $tupid morron ｉｄｉｏｔ imbecil x,moron".split()
    obfuscated += ["i.d.i.o.t", "m-o-r-o-n.", "ídíót", "i\u200bdi\xadot", "іdіоt"]
    obfuscated += ["ediot", "tupid", "omron", "xmoron"]
    benign = "maroon idiom oxymoron studio kind u.s.s.r. élève witch".split()
    actual = scores(
        spark, [f"you are such a {word} today" for word in obfuscated + benign]
    )
    assert [score >= 0.3 for score in actual] == [True] * len(obfuscated) + [
        False
    ] * len(benign)


def test_context_separates_quotation_from_abuse(spark):
    filler = generate_prose(0, 120)
    addressed, baseline, reported, quoted, after_quote, dense, sparse = scores(
        spark,
        [
            "well you stupid idiot go home now",
            "well that stupid idiot went home now",
            "they were called stupid idiot at home",
            "the sign “stupid idiot” was taken down",
            'a "fine" stupid idiot went "home" now',
            f"stupid idiot {filler}",
            f"stupid {filler} idiot",
        ],
    )
    assert addressed > baseline == after_quote > reported > quoted
    assert baseline >= 0.3 > quoted and dense > sparse


def test_first_person_speech_is_not_treated_as_reported(spark):
    first_person, direct, _, after_other_text, reported = scores(
        spark,
        [
            "I said you idiot",
            "oh well you idiot",
            "and I",
            "said you idiot x",
            "x said you idiot",
        ],
    )
    assert first_person == direct > reported == after_other_text


def plain_score(tokens: list[str], model=ToxicityModel()) -> float:
    """Compute the reference score for lowercase, optionally quoted tokens, one match at a time."""
    words = [token.strip('"') for token in tokens]
    matches = {}
    weights = {}
    for i, word in enumerate(words):
        candidates = [(edit_distance(word, term), term) for term in model.terms]
        candidates = [
            match for match in candidates if match[0] <= allowed_edits(match[1])
        ]
        if candidates and word not in model.harmless:
            matches[i] = min(candidates)
    for i, (edits, term) in matches.items():
        quote_starts = [n for n in range(max(i - 40, 0), i + 1) if tokens[n][0] == '"']
        quote_ends = [n for n, token in enumerate(tokens) if token[-1] == '"']
        quoted = (
            quote_starts
            and i
            <= min((n for n in quote_ends if n >= quote_starts[-1]), default=-1)
            <= i + 40
        )
        reported = any(
            words[n] == "said" and words[n - 1 : n] != ["i"]
            for n in range(max(i - 4, 0), i)
        )
        addressed = (
            "you" in words[max(i - 4, 0) : i + 5] and not quoted and not reported
        )
        neighbors = [n for n in matches if n < i][-1:] + [n for n in matches if n > i][
            :1
        ]
        corroborated = any(
            abs(n - i) <= 50 and (not matches[n][0] or matches[n][1] != term)
            for n in neighbors
        )
        isolated_fuzzy_match = edits and not corroborated and not addressed
        factors = zip(
            (0.3, 0.5, 1.5, 0.25), (quoted, reported, addressed, isolated_fuzzy_match)
        )
        weights[i] = 0.9**edits * math.prod(
            factor for factor, applies in factors if applies
        )
    window_sums = (
        sum(w for n, w in weights.items() if i <= n < i + 50) for i in weights
    )
    features = map(
        math.log1p, (sum(weights.values()), max(window_sums, default=0), len(tokens))
    )
    return 1 / (1 + math.exp(-math.sumprod(model.coefficients, [1, *features])))


def test_scores_match_reference(spark):
    rng = random.Random(0)
    words = 'idiot idoit ediot moron morron maroon you i said "so so" "idiot" "moron'.split()
    texts = [
        rng.choices(words + ["and"] * rng.randint(0, 200), k=n) for n in range(1, 250)
    ]
    assert scores(spark, map(" ".join, texts)) == pytest.approx(
        [*map(plain_score, texts)], 1e-5
    )


def test_scores_long_dotted_token_in_linear_time(spark):
    start_time = time.monotonic()
    assert scores(spark, ["a." * 500_000 + "ab"])[0] < 0.3
    assert time.monotonic() - start_time < 60


def test_scores_each_document_independently_and_in_full(spark):
    texts = [
        'he said "you',
        "moron",
        'you" too',
        f"{generate_prose(0, 200_000)} you stupid idiot",
    ]
    actual = scores(spark, [*texts, *EDGE_CASE_TEXTS])
    assert actual[1] == scores(spark, ["moron"])[0] and actual[3] >= 0.3
    assert all(0 < score < 0.1 for score in actual[len(texts) :])


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents(spark, ["you idiot", None]), "score", "predicted"
    )
    duplicated_df = docs.union(docs)
    model = ToxicityModel()
    assert [
        row.predicted for row in score_toxicity(duplicated_df, model).collect()
    ] == [1, 0, 1, 0]
    assert (
        drop_toxic(duplicated_df, model).collect()
        == docs.filter("text IS NULL").collect() * 2
    )
    assert score_toxicity(docs.limit(0), model).collect() == []


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents and labels where every fifth text contains invented insults.

    One toxic text, which also contains a rare word, has 200 near-duplicates.
    """
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(600):
        words = generate_prose(doc_id if doc_id < 400 else 0, 80).split()
        words[rng.randrange(80)] = f"edit{doc_id}"
        if toxic := doc_id % 5 == 0 or doc_id >= 400:
            words[10:10], words[60:60] = ["grobnik"], ["snarfle", "marmalade"][
                : 1 + (doc_id >= 400)
            ]
        elif doc_id % 7 == 0:
            words.append("snaffle")
        texts.append(" ".join(words))
        labels.append((doc_id, int(toxic)))
    edge_case_labels = [(None, 1), (1, None), (0, 0), (9999, 1)]
    return make_documents(spark, texts), make_dataframe(
        spark, "doc_id long, toxic int", labels + edge_case_labels
    )


def test_learns_terms_and_similar_benign_words_ignoring_duplicates(spark, labelled):
    docs, labels = labelled
    model = fit_toxicity(
        with_conflicting_columns(docs, "toxic", "row"), labels, max_examples=500
    )
    assert set(model.terms) - set(ToxicityModel().terms) == {"grobnik", "snarfle"}
    endings = [
        "grobnik snarfle",
        "grobnick sn4rfel",
        "snaffle snaffle",
        "marmalade marmalade",
    ]
    actual = scores(
        spark, [f"{generate_prose(999, 80)} {ending}" for ending in endings], model
    )
    assert [score >= 0.3 for score in actual] == [True, True, False, False]


def test_learns_terms_of_any_length(labelled):
    docs, labels = labelled
    long_word_df = docs.withColumn(
        "text", F.replace("text", F.lit("grobnik"), F.lit("grobnik" * 9))
    )
    assert "grobnik" * 9 in fit_toxicity(long_word_df, labels).terms


def test_held_out_labels_do_not_leak_into_training(labelled):
    docs, labels = labelled
    flipped = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    flipped_labels = labels.withColumn("toxic", flipped)
    assert queries.toxicity_model(docs, labels) == queries.toxicity_model(
        docs, flipped_labels
    )


def test_returns_default_model_when_a_class_is_missing(labelled):
    docs, labels = labelled
    assert fit_toxicity(docs, labels.filter("toxic = 1")) == ToxicityModel()
    assert fit_toxicity(docs.limit(0), labels.limit(0)) == ToxicityModel()


def test_query_is_accurate_on_held_out_documents(spark, small_tables):
    data_dir = str(Path(small_tables).with_name("sf0.1"))
    results = collect_by_id(queries.toxicity_scores(spark, data_dir))
    for doc_id, row in results.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = collect_by_id(spark.read.parquet(f"{data_dir}/labels.parquet"))
    outcomes = [
        (labels[doc_id].toxic, results[doc_id].predicted)
        for doc_id in labels
        if results[doc_id].held_out
    ]
    true_pos, false_neg, true_neg, false_pos = map(
        outcomes.count, [(1, 1), (1, 0), (0, 0), (0, 1)]
    )
    assert (
        true_pos / (true_pos + false_neg) > 0.9
        and true_neg / (true_neg + false_pos) > 0.99
    )
