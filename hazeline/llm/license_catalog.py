"""Catalog of equivalent phrases, sentence patterns and matching rules for license notices.

Sentence patterns match normalized text: lowercased, with punctuation and articles removed and
equivalent phrases replaced. Licenses are named by their SPDX identifiers.
"""

from __future__ import annotations

# A sentence with a strong stem is legal language. One with no candidate stem is ordinary prose.
STRONG_STEMS = ("licens", "licenc", "lizenz", "copyright")
CANDIDATE_STEMS = (
    *STRONG_STEMS,
    *(
        "©",
        "reserv",
        "réserv",
        "vorbehalten",
        "domain",
        "permission",
        "redistribut",
        "warrant",
    ),
    *("commons", "cc by", "cc-by", "cc0", "gpl", "software", "endorse"),
)

# (pattern, replacement) pairs that normalize equivalent phrases, applied in order.
EQUIVALENT_PHRASES = (
    (r"\b(?:the|an?|gnu) ", ""),
    (r"\blicenc", "licens"),
    (r"\bunder (?:terms (?:and conditions )?of )", "under "),
    (
        r"\b(?:(?:released|distributed|published|available|provided|offered|shared|modify it)"
        r" under|(?:covered|governed) by(?=.{0,80}\b(?:licens|[al]?gpl|mpl|cc|commons))"
        r"|subject to terms of|(?:lizenziert|steht) unter|sous (?:la |une )?license"
        r"|bajo (?:la |una )?licensia|opensource org licenses?)\b",
        "licensed under",
    ),
    (r"\bcreativecommons org (?:licenses|publicdomain)\b", "licensed under cc"),
    (r"\b(is|are) (not |)((?:\S+ ){0,3}\S+) licensed$", "$1 $2licensed under $3"),
    (r"\baffero general public license\b", "agpl"),
    (r"\b(?:lesser|library) general public license\b", "lgpl"),
    (r"\bgeneral public license\b", "gpl"),
    (r"\bfree documentation license\b", "gfdl"),
    (r"\bmozilla public license\b", "mpl"),
    (r"\beclipse public license\b", "epl"),
    (r" as published by free software foundation(?: either)?", ""),
    (r"(?: version | ?v ?)(?=\d)", " "),
    (
        r"(?: of license)? or (?:at your option )?(?:any )?later(?: version)?",
        " or later",
    ),
    (
        r"\bunder (\d[.\d]*(?: or later)?) of ([al]?gpl|gfdl|mpl|apache)\b",
        "under $2 $1",
    ),
    (r"\bcreative commons\b", "cc"),
    # The Creative Commons terms in English, German, French and Spanish.
    (r"\b(?:attribution|namensnennung|atribución|reconocimiento)\b", "by"),
    (
        r"\b(?:non ?commercial|nicht ?kommerziell|pas d utilisation commerciale|no ?comercial)",
        "nc",
    ),
    (
        r"\b(?:share ?alike|weitergabe unter gleichen bedingungen"
        r"|partage dans les mêmes conditions|compartir ?igual)\b",
        "sa",
    ),
    (
        r"\b(?:no ?deriv(?:s|atives|ative works)|keine ?bearbeitung(?:en)?|pas de modification"
        r"|sin ?derivadas)\b",
        "nd",
    ),
    # A license title, optionally followed by its date.
    (
        r"^((?:mit|isc|bsd \d clause) license(?: mit)?"
        r"|(?:apache license|[al]?gpl|gfdl|mpl) \d[.\d]*)(?: (?:\d+ )?[a-z]+ \d{4}\b.*)?$",
        "license $1",
    ),
)

_GNU_VERSIONS = {
    "AGPL": ("3.0",),
    "GFDL": ("1.1", "1.2", "1.3"),
    "GPL": ("1.0", "2.0", "3.0"),
    "LGPL": ("2.0", "2.1", "3.0"),
}
_VERSIONS = {"Apache": ("1.1", "2.0"), "EPL": ("1.0", "2.0"), "MPL": ("1.1", "2.0")} | {
    f"CC-BY{terms}": ("1.0", "2.0", "2.5", "3.0", "4.0")
    for terms in ("-NC-ND", "-NC-SA", "-NC", "-ND", "-SA", "")
}


def _build_license_name_patterns() -> dict[str, str]:
    """Map each license to a regex for its name. Versioned names precede the bare family name."""
    patterns = {}
    for family, versions in (_GNU_VERSIONS | _VERSIONS).items():
        normalized_family = family.lower().replace("-", " ")
        for version in versions:
            version_pattern = version.replace(".", r"\.").replace(r"\.0", r"(?:\.0)?")
            pattern = rf"{normalized_family}(?: software)?(?: license)? {version_pattern}(?![.\d])"
            if family in _GNU_VERSIONS:
                patterns[f"{family}-{version}-or-later"] = f"{pattern} or later"
                patterns[f"{family}-{version}-only"] = pattern
            else:
                patterns[f"{family}-{version}"] = pattern
        patterns[family] = normalized_family
    return patterns | {
        "BSD-3-Clause": "bsd 3 clause|(?:3 clause|new|modified|revised) bsd",
        "BSD-2-Clause": "bsd 2 clause|(?:2 clause|simplified) bsd",
        "BSD": "bsd",
        "BSL-1.0": "boost software license",
        "CC0-1.0": "(?:cc )?cc0|cc zero",
        "ISC": "isc",
        "MIT": "mit",
        "Unlicense": "unlicense",
        "Zlib": "zlib",
    }


LICENSE_NAME_PATTERNS = _build_license_name_patterns()

_ANY_NAME = rf"(?:{'|'.join(LICENSE_NAME_PATTERNS.values())})\b"

# Matches a license grant clause. A license name must directly follow the grant phrase, and the
# clause ends at a contrasting or qualifying word, or at the end of the sentence.
GRANT = (
    r"(?:\blicensed (?:under|as) |^licenses? |^(?=cc by|cc0))"
    r"(?:(?:both|dual|either|free|license|of|open|permissive|source|standard|terms) ){0,4}"
    rf"({_ANY_NAME}.*?)(?: (?:but|except|instead|not|rather|unlike|which|who|without)\b|$)"
)
# Each name in the clause maps to GRANT:<license>, unless it follows one of these prepositions.
GRANTED_NAME = (
    rf"(?<! (?:at|by|in|to) )(?<! for )(?<! (?:from|like|than|with) )\b{_ANY_NAME}"
)

# Match an SPDX tag and the identifiers in its expression, excluding license exceptions.
SPDX_TAG = r"SPDX-License-Identifier:([\w.+():\t -]*+)"
SPDX_IDENTIFIER = (
    r"(?i)(?<![\w.+-])(?<!with )(?!(?:and|or|with)\b)[a-z0-9][\w.-]*[a-z0-9]\+?"
)
# Deprecated SPDX identifiers and their replacements.
DEPRECATED_IDENTIFIERS = (
    (r"^((?:[AL]?GPL|GFDL)-\d\.\d)\+$", "$1-or-later"),
    (r"^((?:[AL]?GPL|GFDL)-\d\.\d)$", "$1-only"),
)

# Phrases near the start and end of the full GNU, Apache and Mozilla license texts.
_LICENSE_START_PATTERNS = (
    "everyone is permitted to copy and distribute verbatim copies of this license",
    "license shall mean terms and conditions for use reproduction and distribution",
    "license means this document",
)
_LICENSE_END_PATTERNS = (
    "use lgpl instead of this license",
    "how to apply and follow agpl",
    "disclaims all copyright interest in (?:library frob|program gnomovision program to)",
    "we recommend releasing these examples in parallel",
    "specific language governing permissions and limitations under license",
    "recipient may use your version of this file under either",
    "this source code form is incompatible with secondary licenses",
)

# (identifier, pattern) pairs for sentences in standard license texts. The first match is used.
SENTENCE_PATTERNS = (
    (
        "DENIAL",
        r"\b(?:not|never|no longer|cannot|\w+n t) (?:\w+ ){0,2}licensed under\b",
    ),
    (
        "MIT_PERMISSION",
        r"permission is hereby granted free of charge to any person obtaining",
    ),
    (
        "MIT_NOTICE",
        r"above copyright notice and this permission notice .{0,80}shall be included",
    ),
    (
        "BOOST_PERMISSION",
        r"permission is hereby granted free of charge to any person or organi",
    ),
    ("BOOST_NOTICE", r"copyright notices in software and this entire statement"),
    (
        "BSD_PERMISSION",
        r"redistribution and use in source and binary forms .{0,80}are permitted",
    ),
    ("BSD_SOURCE", r"redistributions of source code must retain"),
    ("BSD_BINARY", r"redistributions in binary form must reproduce"),
    (
        "BSD_ADVERTISING",
        r"all advertising materials mentioning features or use of this software",
    ),
    (
        "BSD_ENDORSEMENT",
        r"be used to endorse or promote products derived from this software",
    ),
    (
        "ISC_PERMISSION",
        r"permission to use copy modify .{0,80}or without fee .{0,80}provided that",
    ),
    (
        "FREE_PERMISSION",
        r"permission to use copy modify and .{0,80}with or without fee is hereby",
    ),
    (
        "ZLIB_PERMISSION",
        r"permission is granted to anyone to use this software for any purpose",
    ),
    ("ZLIB_ORIGIN", r"origin of this software must not be misrepresented"),
    ("TEXT_OPENS", "|".join(_LICENSE_START_PATTERNS)),
    ("TEXT_CLOSES", "|".join(_LICENSE_END_PATTERNS)),
    ("UNENCUMBERED", r"free and unencumbered software released into public domain"),
    (
        "PUBLIC_DOMAIN",
        r"\b(?:is|are|placed|released|dedicated) (?:in|into|to) public domain",
    ),
    ("AS_IS", r"\b(?:provided|on) as is\b|without any warranty"),
    (
        "POINTER",
        r"\b(?:obtain|received) copy of (?:license|[al]?gpl)|^see (?:license|[al]?gpl)",
    ),
    (
        "RESERVED",
        r"all rights reserved|alle rechte vorbehalten|tous droits réservés"
        r"|todos los derechos reservados",
    ),
    ("COPYRIGHT", r"^copyright (?:c |\d{4})"),
)

# Licenses as sequences of sentence identifiers. Rules consume their matches, so longer go first.
# A full license text grants only the license in its title; sample notices and options are ignored.
RULES = (
    (
        "$1",
        r"GRANT:(\S++) [^:]{0,200}?TEXT_OPENS (?:(?!TEXT_OPENS)\S++ ){0,300}?TEXT_CLOSES",
    ),
    (
        "BSD-4-Clause",
        r"BSD_PERMISSION BSD_SOURCE BSD_BINARY BSD_ADVERTISING( -)? BSD_ENDORSEMENT",
    ),
    ("BSD-3-Clause", r"BSD_PERMISSION BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT"),
    ("BSD-2-Clause", r"BSD_PERMISSION BSD_SOURCE BSD_BINARY"),
    ("MIT", r"MIT_PERMISSION MIT_NOTICE"),
    ("MIT-0", r"MIT_PERMISSION AS_IS"),
    ("BSL-1.0", r"BOOST_PERMISSION BOOST_NOTICE"),
    ("Zlib", r"ZLIB_PERMISSION ZLIB_ORIGIN"),
    ("0BSD", r"FREE_PERMISSION AS_IS"),
    ("ISC", r"ISC_PERMISSION"),
    ("Unlicense", r"UNENCUMBERED"),
    ("$1", r"GRANT:(\S+)"),
    ("LicenseRef-Public-Domain", r"PUBLIC_DOMAIN"),
    # Directly before a license, "all rights reserved" is just part of the copyright line.
    (
        "LicenseRef-All-Rights-Reserved",
        r"RESERVED(?!(?: COPYRIGHT| RESERVED| AS_IS){0,8} =)",
    ),
)

# License categories and their identifier prefixes, from most to least restrictive.
_CLASSES = {
    "reserved": "LicenseRef-All-Rights-Reserved|UNLICENSED",
    "restricted": "BUSL|Elastic|PolyForm|SSPL",
    "non_commercial": "CC-BY-NC",
    "no_derivatives": "CC-BY-ND",
    "unknown": None,
    "copyleft": "AGPL|CC-BY-SA|CDDL|EPL|EUPL|GFDL|GPL|LGPL|MPL|ODbL|OFL|OSL",
    "permissive": "0BSD|AFL|Apache|Artistic|BSD|BSL|CC-BY|ISC|MIT|NCSA|PSF|UPL|X11|Zlib",
    "public_domain": "CC0|LicenseRef-Public-Domain|PDDL|Unlicense",
}
_UNLISTED = rf"(?!(?:{'|'.join(filter(None, _CLASSES.values()))})\b)\w+"
CATEGORIES = tuple(
    (category, rf"(?i)(?<!\S)(?:{prefixes or _UNLISTED})\b")
    for category, prefixes in _CLASSES.items()
)
