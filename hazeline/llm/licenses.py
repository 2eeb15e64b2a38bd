"""Licence recognition by sentence rules (German, Manabe and Inoue, 2010), in built-in functions.

A text is cut into sentences, each legal sentence is normalised and mapped to the identifier of a
known licence sentence, and ordered rules are matched against the sequence of identifiers.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm import license_catalog as catalog
from hazeline.llm.columns import let, as_text, unpacked

UNKNOWN = "UNKNOWN"
PROSE = "-"

# Notices wrap their lines, so a line break ends a sentence only next to one that stands alone.
_COMMENT_PREFIX = r"[ \t\r/*#;%!<>-]*+"
_SENTENCE_END = "|".join(
    (
        r"[.!?](?<!\bv\.)[\"')]?\s",
        r":(?<=conditions:|met:|following:|restrictions:)\s",
        rf"\n(?={_COMMENT_PREFIX}(?:\n|Copyright|SPDX|Licen[cs]e[d:]|Released|Permission|Redistrib|This ))",
    )
)
_STANDALONE_LINE = r"(SPDX-License-Identifier:[^\n]*+|(?i:all rights reserved))"
# In German, "mit" before another word is a preposition and no licence.
_GERMAN_WITH = r"\bmit (?!(?i:li[cz]en|or\b|and\b))(?=\p{L})"


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add what each whole text says about its licensing, replacing columns of these names.

    - `licenses`: SPDX identifiers in order of first appearance; the family alone if a notice
      gives no version.
    - `license_category`: the most restrictive class among them. It is ``unknown`` for a licence
      that the catalogue lacks, or if legal sentences complete no rule, and ``none`` without any.
    - `license_sentences`: the identifiers of the legal sentences, as evidence.

    Null and empty texts have no licences. Rows are independent, so repeated rows and other columns
    pass through, an empty table stays empty, and nothing is shuffled.
    """
    findings = let(let(as_text(text), _sentence_identifiers), _match_license_rules)
    scanned = docs.select(F.struct("*").alias("row"), F.inline(F.array(findings)))
    return unpacked(scanned, **{name: F.col(name) for name in scanned.columns[1:]})


def _contains_any_stem(
    text: Column, stems: Iterable[str] = catalog.CANDIDATE_STEMS
) -> Column:
    return let(F.lower(text), lambda lower: reduce(or_, map(lower.contains, stems)))


def _sentence_identifiers(text: Column) -> Column:
    """One entry per sentence, but only one for each run of ordinary prose."""
    sentences = F.split(F.regexp_replace(text, _STANDALONE_LINE, "$1. "), _SENTENCE_END)
    identifiers = F.transform(
        F.filter(sentences, lambda sentence: sentence.rlike(r"\p{L}{2}")),
        lambda sentence: F.when(~_contains_any_stem(sentence), PROSE).otherwise(
            F.coalesce(
                _tagged(sentence),
                let(_normalize_sentence(sentence), _classify_sentence),
            )
        ),
    )
    folded = let(
        identifiers,
        lambda all_: F.filter(
            all_,
            lambda one, at: (one != PROSE) | ~F.get(all_, at - 1).eqNullSafe(PROSE),
        ),
    )
    return F.when(_contains_any_stem(text), F.array_join(folded, " ")).otherwise("")


def _normalize_sentence(sentence: Column) -> Column:
    plain = F.lower(F.regexp_replace(sentence, _GERMAN_WITH, "with "))
    plain = F.regexp_replace(plain, "©", " copyright ")
    plain = F.regexp_replace(plain, r"(?<=\d)\+", " or later")
    plain = F.regexp_replace(plain, r"(?<!\d)\.|\.(?!\d)", " ")
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\d.]+", " "))
    return _apply_replacements(plain, catalog.EQUIVALENT_PHRASES)


def _first_matching_name(
    text: Column, named_patterns: Iterable[tuple[str, str]]
) -> Column:
    return F.coalesce(
        *(F.when(text.rlike(pattern), name) for name, pattern in named_patterns)
    )


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    return reduce(
        lambda so_far, pair: F.regexp_replace(so_far, *pair), replacements, text
    )


def _format_grants(licences: Column) -> Column:
    listed = F.array_join(
        F.transform(licences, lambda name: F.concat(F.lit("GRANT:"), name)), " "
    )
    return let(listed, lambda found: F.when(found != "", found))


def _tagged(sentence: Column) -> Column:
    """The grants of an SPDX tag, whose identifiers are taken as they are written."""
    expression = F.regexp_extract(sentence, catalog.SPDX_TAG, 1)
    names = F.regexp_extract_all(expression, F.lit(catalog.SPDX_IDENTIFIER), 0)
    return _format_grants(
        F.transform(
            names,
            lambda name: _apply_replacements(name, catalog.DEPRECATED_IDENTIFIERS),
        )
    )


def _classify_sentence(sentence: Column) -> Column:
    """A denial outranks a grant by name, which outranks the other known sentences."""
    clause = F.regexp_extract(sentence, catalog.GRANT, 1)
    mentions = F.regexp_extract_all(clause, F.lit(catalog.GRANTED_NAME), 0)
    whole_names = [
        (licence, f"^(?:{name})$")
        for licence, name in catalog.LICENSE_NAME_PATTERNS.items()
    ]
    return F.coalesce(
        _first_matching_name(sentence, catalog.SENTENCE_PATTERNS[:1]),
        _format_grants(
            F.transform(
                mentions, lambda mention: _first_matching_name(mention, whole_names)
            )
        ),
        _first_matching_name(sentence, catalog.SENTENCE_PATTERNS[1:]),
        F.when(_contains_any_stem(sentence, catalog.STRONG_STEMS), UNKNOWN).otherwise(
            PROSE
        ),
    )


def _match_license_rules(sequence: Column) -> Column:
    matched = sequence
    for licence, sentences in catalog.RULES:
        matched = F.regexp_replace(matched, rf"(?<!\S){sentences}(?!\S)", f"={licence}")
    evidence = F.regexp_extract_all(sequence, F.lit(r"\w\S*"), 0)

    def describe(licenses: Column) -> Column:
        category = F.coalesce(
            _first_matching_name(F.array_join(licenses, " "), catalog.CATEGORIES),
            F.when(sequence.rlike(r"\w"), "unknown").otherwise("none"),
        )
        return F.struct(
            licenses.alias("licenses"),
            category.alias("license_category"),
            evidence.alias("license_sentences"),
        )

    return let(
        F.array_distinct(F.regexp_extract_all(matched, F.lit(r"=(\S+)"))), describe
    )
