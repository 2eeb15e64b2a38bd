"""Python reference scanner that applies the license catalog's patterns and rules to one text."""

import regex

from hazeline.llm import license_catalog as catalog
from hazeline.llm import licenses

PUNCTUATION_REPLACEMENTS = (
    ("©", " copyright "),
    (r"(?<=\d)\+", " or later"),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\d.]+", " "),
    (r"^ | $", ""),
)


def apply_replacements(text, replacements):
    for pattern, replacement in replacements:
        text = regex.sub(pattern, replacement.replace("$", "\\"), text)
    return text


def find_license_ids(sentence):
    if not any(stem in sentence.lower() for stem in catalog.CANDIDATE_STEMS):
        return ["-"]
    if tag_match := regex.search(catalog.SPDX_TAG, sentence):
        if spdx_ids := regex.findall(catalog.SPDX_IDENTIFIER, tag_match[1]):
            return [
                f"GRANT:{apply_replacements(spdx_id, catalog.DEPRECATED_IDENTIFIERS)}"
                for spdx_id in spdx_ids
            ]
    normalized = regex.sub(licenses._GERMAN_WITH, "with ", sentence).lower()
    normalized = apply_replacements(
        normalized, [*PUNCTUATION_REPLACEMENTS, *catalog.EQUIVALENT_PHRASES]
    )
    sentence_ids = [
        name
        for name, pattern in catalog.SENTENCE_PATTERNS
        if regex.search(pattern, normalized)
    ]
    if "DENIAL" not in sentence_ids and (
        grant_match := regex.search(catalog.GRANT, normalized)
    ):
        name_patterns = catalog.LICENSE_NAME_PATTERNS.items()
        return [
            next(
                f"GRANT:{license_id}"
                for license_id, pattern in name_patterns
                if regex.fullmatch(pattern, mention)
            )
            for mention in regex.findall(catalog.GRANTED_NAME, grant_match[1])
        ]
    return sentence_ids[:1] or [
        "UNKNOWN" if any(stem in normalized for stem in catalog.STRONG_STEMS) else "-"
    ]


def scan(text):
    """Return the licenses detected in `text` and the IDs of its license-related sentences."""
    id_sequence, text = [], regex.sub(licenses._STANDALONE_LINE, r"\1. ", text or "")
    for sentence in regex.split(licenses._SENTENCE_END, text):
        if regex.search(r"\p{L}{2}", sentence):
            sentence_ids = find_license_ids(sentence)
            id_sequence += (
                [] if sentence_ids == ["-"] == id_sequence[-1:] else sentence_ids
            )
    matched = apply_replacements(
        " ".join(id_sequence),
        [(rf"(?<!\S){rule}(?!\S)", f"={name}") for name, rule in catalog.RULES],
    )
    license_ids = dict.fromkeys(
        token[1:] for token in matched.split() if token.startswith("=")
    )
    return list(license_ids), [token for token in id_sequence if token != "-"]
