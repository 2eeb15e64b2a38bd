"""Toxicity scoring from exact and fuzzy lexicon hits, weighted by context.

A hit is down-weighted inside quotation marks or after a reporting verb, and up-weighted when someone
is addressed. A fuzzy hit with no supporting context is probably a different word and gets the lowest
weight. A logistic model converts the total weight and the densest window into a probability.
`toxicity_training` learns the lexicon and the coefficients from labels.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.batches import WordCache, bounded_slices, broadcast_per_worker
from hazeline.llm.columns import as_text
from hazeline.llm.fuzzy_lexicon import FuzzyLexicon, Match, allowed_edits

THRESHOLD = 0.3
FEATURES = ("evidence", "densest", "words")
MISSPELLING_WEIGHT = 0.9

# Common English insults, which make the scorer usable without labelled data.
SEED_TERMS = (
    "asshole bastard bitch cretin dickhead dimwit douchebag dumbass halfwit idiot imbecile jackass "
    "moron motherfucker nitwit scumbag shithead stupid"
).split()
# Benign words that are one edit away from a seed term.
SEED_ALLOWLIST = (
    "batch birch boron botch ditch hitch idiom itch maroon mormon pitch witch".split()
)

# First-person, second-person and reported-speech cue words in four languages.
_FIRST_PERSON = set("i we ich wir j je nous yo".split())
_SECOND_PERSON = set(
    "you your yours yourself u ur dich dir dein deine toi vous tú usted".split()
)
_REPORTED_SPEECH_CUES = set(
    "called calling insult quote quoted quotes reported said says slur term word words wrote "
    "genannt nannte sagte wort dit mot traité dijo llamó palabra".split()
)
_LEETSPEAK_MAP = str.maketrans("013457@$!", "oieastasi")
# Map Cyrillic and Greek homoglyphs to Latin letters, and strip combining accents.
_HOMOGLYPH_MAP = str.maketrans("аеіјорсухѕαιορυ", "aeijopcyxsaiopu")
_HOMOGLYPH_MAP |= dict.fromkeys(range(0x300, 0x370))

_WORD = re.compile(r"\$?[^\W_]+(?:[@$*!][^\W_]+)*")
_REPEATED_CHARS = re.compile(r"(.)\1{2,}")
_INVISIBLE = re.compile(r"[\xad\u200b-\u200d\u2060\ufeff]")
_SPELLED_OUT = re.compile(r"(?<!\w)(?:[^\W\d_][._-]){3,}+[^\W\d_]?(?P<more>\w?)")
_OPENING_QUOTE = re.compile(r"""[(\[]?(?:["'‘“„»]\w|«)""")
_CLOSING_QUOTE = re.compile(r"""(?:.["'’“”«]|»)[.,;:!?)\]]*+$""")
_ADDRESSES = 1
_REPORTS = 2
_OPENS = 4
_CLOSES = 8
_SPEAKS = 16

_CUE_WORDS = 4
_QUOTATION_WORDS = 40
_DENSITY_WORDS = 50
_ADDRESSED = 1.5
_REPORTED = 0.5
_QUOTED = 0.3
_STRAY = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic coefficients for `FEATURES` (intercept first). Defaults need no training.

    `terms` maps each term to its weight, and `trust` to the per-edit multiplier applied to its
    misspellings. `harmless` is an allowlist of benign words that resemble a term.
    """

    terms: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS, 1.0)
    )
    trust: Mapping[str, float] = field(default_factory=dict)
    harmless: frozenset[str] = frozenset(SEED_ALLOWLIST)
    coefficients: tuple[float, ...] = (-3.5, 1.0, 4.0, -0.15)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add or replace `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`).

    The score depends only on the row's full text; null and empty texts are scored as having no
    hits. Rows are scored independently, so duplicate rows and other columns pass through, empty
    input gives empty output, and no shuffle is needed.
    """
    scored = docs.withColumn("score", _compute_score(docs.sparkSession, model, text))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts to be toxic, leaving columns unchanged."""
    return docs.filter(_compute_score(docs.sparkSession, model, text) < threshold)


def toxicity_features(
    spark: SparkSession, model: ToxicityModel, text: Column | str
) -> Column:
    """Return a `FEATURES` struct: log1p of total hit weight, densest window weight and token count."""
    get_matcher = broadcast_per_worker(spark, _LexiconMatcher(model))

    @F.arrow_udf(f"struct<{', '.join(f'{name}: double' for name in FEATURES)}>")
    def extract_features(texts: pa.Array) -> pa.Array:
        values = np.empty((len(FEATURES), len(texts)))
        for chunk in bounded_slices(texts):
            values[:, chunk] = get_matcher().features(texts[chunk])
        return pa.StructArray.from_arrays(list(values), FEATURES)

    return extract_features(as_text(text))


def extract_normalized_words(text: str) -> list[str]:
    """Tokenize a text into lowercase words, mapping leetspeak digits and symbols to letters."""
    words = _WORD.findall(unicodedata.normalize("NFKC", text).lower())
    return [
        w if w.isalpha() or w.isdigit() else w.translate(_LEETSPEAK_MAP) for w in words
    ]


def closest_term(lexicon: FuzzyLexicon, word: str) -> Match | None:
    """Match a word against the lexicon, retrying with repeated characters collapsed.

    Added accents and homoglyphs together count as one edit.
    """
    match = lexicon.match(word)
    if not match and _REPEATED_CHARS.search(word):
        match = lexicon.match(_REPEATED_CHARS.sub(r"\1", word))
    if not match and not word.isascii():
        normalized_match = lexicon.match(
            unicodedata.normalize("NFD", word).translate(_HOMOGLYPH_MAP)
        )
        if (
            normalized_match
            and not normalized_match.edits
            and allowed_edits(normalized_match.term)
        ):
            return Match(1, normalized_match.term)
    return match


def _deobfuscate_token(token: str) -> str:
    """Strip invisible characters and the separators between spelled-out letters."""
    visible = _INVISIBLE.sub("", token)
    return _SPELLED_OUT.sub(
        lambda match: match[0] if match["more"] else match[0][::2], visible
    )


def _compute_score(spark: SparkSession, model: ToxicityModel, text: str) -> Column:
    features = toxicity_features(spark, model, text)
    intercept, *weights = model.coefficients
    logit = sum(
        (features[name] * weight for name, weight in zip(FEATURES, weights)),
        F.lit(intercept),
    )
    return 1 / (1 + F.exp(-logit))


class _LexiconMatcher:
    """Matches texts against a model's lexicon. Each worker builds the automaton once, on first use."""

    def __init__(self, model: ToxicityModel) -> None:
        self._model = model

    def features(self, texts: pa.Array) -> np.ndarray:
        tokens = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
        token_columns = self._memo.lookup(tokens.values).flatten()
        weights, fuzzy_term_ids, cues = (column.to_numpy() for column in token_columns)
        bounds = tokens.offsets.to_numpy()
        cues = _drop_self_quote_cues(cues, bounds)
        hits = np.flatnonzero(weights)
        text_idx = np.searchsorted(bounds, hits, "right") - 1
        start = bounds[text_idx]
        end = bounds[text_idx + 1]
        is_supported = (np.diff(hits) <= _DENSITY_WORDS) & (np.diff(text_idx) == 0)
        is_supported &= np.diff(fuzzy_term_ids[hits]) != 0
        is_isolated = (
            (fuzzy_term_ids[hits] > 0)
            & ~np.r_[False, is_supported]
            & ~np.r_[is_supported, False]
        )
        hit_weights = weights[hits] * _context_weights(
            cues, hits, start, end, is_isolated
        )

        # Fixed-point values keep a text's sums independent of the texts before it in the batch.
        prefix_sums = np.r_[0, np.cumsum(np.rint(hit_weights * 1e6))]
        window_end = np.searchsorted(hits, np.minimum(hits + _DENSITY_WORDS, end))
        max_density = np.zeros(len(texts))
        np.maximum.at(
            max_density, text_idx, (prefix_sums[window_end] - prefix_sums[:-1]) / 1e6
        )
        return np.log1p(
            [
                np.bincount(text_idx, hit_weights, len(texts)),
                max_density,
                np.diff(bounds),
            ]
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._read_tokens)

    @cached_property
    def _lexicon(self) -> FuzzyLexicon:
        return FuzzyLexicon(self._model.terms)

    def _read_tokens(self, tokens: list[str]) -> pa.Array:
        fields = {"weight": "float32", "misspells": "uint32", "cues": "int8"}
        return pa.array(map(self._read, tokens), pa.struct(fields))

    def _read(self, token: str) -> tuple[float, int, int]:
        words = extract_normalized_words(
            token if token.isalpha() else _deobfuscate_token(token)
        )
        cues = _ADDRESSES * (not _SECOND_PERSON.isdisjoint(words))
        cues |= _REPORTS * (not _REPORTED_SPEECH_CUES.isdisjoint(words))
        cues |= _SPEAKS * (not _FIRST_PERSON.isdisjoint(words))
        if not token.isalpha():
            cues |= _OPENS * bool(_OPENING_QUOTE.match(token)) | _CLOSES * bool(
                _CLOSING_QUOTE.search(token)
            )
        return *max(map(self._hit, words), default=(0.0, 0)), cues

    def _hit(self, word: str) -> tuple[float, int]:
        """Return a word's weight and the matched term's checksum (0 unless the match is fuzzy)."""
        match = closest_term(self._lexicon, word)
        if not match or match.edits and word in self._model.harmless:
            return 0.0, 0
        edit_multiplier = self._model.trust.get(match.term, MISSPELLING_WEIGHT)
        weight = self._model.terms[match.term] * edit_multiplier**match.edits
        return weight, zlib.crc32(match.term.encode()) if match.edits else 0


def _drop_self_quote_cues(cues: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Clear reported-speech cues after a first-person word, since "I said" quotes no one else."""
    cues = cues.copy()
    cues[np.setdiff1d(np.flatnonzero(cues & _SPEAKS) + 1, bounds)] &= ~_REPORTS
    return cues


def _context_weights(
    cues: np.ndarray,
    hits: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    is_isolated: np.ndarray,
) -> np.ndarray:
    """Return each hit's weight multiplier, based on nearby cues between its text's `start` and `end`.

    `is_isolated` marks fuzzy hits that have neither an exact hit nor a hit on another term nearby.
    """

    def find_last_cue(cue: int, until: np.ndarray) -> np.ndarray:
        positions = np.r_[-1, np.flatnonzero(cues & cue)]
        return positions[np.searchsorted(positions, until, "right") - 1]

    def has_cue_within(cue: int, before: int, after: int) -> np.ndarray:
        return find_last_cue(cue, np.minimum(hits + after, end - 1)) >= np.maximum(
            hits - before, start
        )

    enclosed = has_cue_within(_OPENS, _QUOTATION_WORDS, 0) & has_cue_within(
        _CLOSES, 0, _QUOTATION_WORDS
    )
    quoted = enclosed & (find_last_cue(_OPENS, hits) > find_last_cue(_CLOSES, hits - 1))
    reported = has_cue_within(_REPORTS, _CUE_WORDS, 0)
    addressed = has_cue_within(_ADDRESSES, _CUE_WORDS, _CUE_WORDS) & ~quoted & ~reported
    unsupported = is_isolated & ~addressed
    return (
        _QUOTED**quoted
        * _REPORTED**reported
        * _ADDRESSED**addressed
        * _STRAY**unsupported
    )
