"""Tests for license detection. Notices are abridged and their copyright holders are fictional."""

from pathlib import Path

import pytest

from hazeline.llm import queries
from hazeline.llm.licenses import scan_licenses
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    collect_by_id,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.plain_licenses import scan

RESERVED = "LicenseRef-All-Rights-Reserved"
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person\n# obtaining a copy."
)
MIT_NOTICE = (
    "The above copyright notice and this permission notice shall be\n# included in all."
)
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
BSD_GRANT = """/* Copyright (c) 2001 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ADVERTISING_CLAUSE = " * 3. All advertising materials mentioning features or use of this software say so.\n"
BSD_ENDORSEMENT_CLAUSE = " * 4. No name may be used to endorse or promote products\n * derived from this software."
GNU_NOTICE_TEMPLATE = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation; either version {} of the License, or
(at your option) any later version."""
VERBATIM_COPY_NOTICE = "Everyone is permitted to copy and distribute verbatim copies of this license document."
GPL_TEXT = f"""GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n{VERBATIM_COPY_NOTICE}
You may link with a work licensed under version 3 of the GNU Affero General Public License.
{GNU_NOTICE_TEMPLATE.format("", 3)} Or use the GNU Lesser General Public License instead of this License.\n\n"""
LGPL_TEXT = f"GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n{VERBATIM_COPY_NOTICE}\n\n"
SPDX_TAG = "SPDX-License-Identifier:"

CASES = [
    (GPL_TEXT, ["GPL-3.0-only"], "copyleft"),
    (
        f"{LGPL_TEXT}{GPL_TEXT}The photos are licensed under CC BY-ND 4.0.",
        ["LGPL-3.0-only", "GPL-3.0-only", "CC-BY-ND-4.0"],
        "no_derivatives",
    ),
    (f"# {SPDX_TAG} 0BSD", ["0BSD"], "permissive"),
    (f"<!-- {SPDX_TAG} BSL-1.0--> and more", ["BSL-1.0"], "permissive"),
    (f"/* {SPDX_TAG} MIT-0 */", ["MIT-0"], "permissive"),
    (f"{SPDX_TAG} MIT AND BUSL-1.1", ["MIT", "BUSL-1.1"], "restricted"),
    (f"{SPDX_TAG} MIT AND LicenseRef-House", ["MIT", "LicenseRef-House"], "unknown"),
    (
        f"{SPDX_TAG} (GPL-2.0+ WITH Linux-syscall-note) OR ISC",
        ["GPL-2.0-or-later", "ISC"],
        "copyleft",
    ),
    ("Licensed under the MIT License, not the GPL.", ["MIT"], "permissive"),
    ("Dr. Lee is licensed as a physician and teaches at MIT.", [], "unknown"),
    ("It is licensed under the GPL and was written at MIT.", ["GPL"], "copyleft"),
    (
        "Licensed under MIT for code and CC BY-NC for data.",
        ["MIT", "CC-BY-NC"],
        "non_commercial",
    ),
    (
        "Licensed under either of Apache-2.0 or MIT.",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    ("Released under the MIT License.", ["MIT"], "permissive"),
    (
        "no full stop\nLicensed under the Apache License, Version 2.0 (the 'License')",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("LICENCED UNDER GPLv2+", ["GPL-2.0-or-later"], "copyleft"),
    ("Distributed under the GPL.", ["GPL"], "copyleft"),
    (GNU_NOTICE_TEMPLATE.format("", 2), ["GPL-2.0-or-later"], "copyleft"),
    (GNU_NOTICE_TEMPLATE.format("Lesser ", 2.1), ["LGPL-2.1-or-later"], "copyleft"),
    (
        "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "non_commercial"),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 License",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: MIT OR GPL-3.0-or-later\nint bsd;",
        ["MIT", "GPL-3.0-or-later"],
        "copyleft",
    ),
    (
        "This text is in the public domain.",
        ["LicenseRef-Public-Domain"],
        "public_domain",
    ),
    ("© 2020 Example. All Rights Reserved", [RESERVED], "reserved"),
    ("All rights reserved. Some prose. License: ISC", [RESERVED, "ISC"], "reserved"),
    (
        f"# {MIT_GRANT}\n#\n# {MIT_NOTICE}\n# {WARRANTY_DISCLAIMER}",
        ["MIT"],
        "permissive",
    ),
    (f"{MIT_GRANT} {WARRANTY_DISCLAIMER}", ["MIT-0"], "permissive"),
    (BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE, ["BSD-2-Clause"], "permissive"),
    (
        BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ADVERTISING_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-4-Clause"],
        "permissive",
    ),
    (f"{MIT_NOTICE} {MIT_GRANT}", [], "unknown"),
    (f"{MIT_GRANT} Only on Sundays. {MIT_NOTICE}", [], "unknown"),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("This project is MIT licensed.", ["MIT"], "permissive"),
    ("This project is not MIT-licensed.", [], "unknown"),
    ("The MIT License (MIT)\n\nCopyright (c) 2020 Example", ["MIT"], "permissive"),
    ("Apache License\nVersion 2.0, January 2004", ["Apache-2.0"], "permissive"),
    (
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        "See https://creativecommons.org/licenses/by-sa/4.0/ too.",
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    (
        "https://creativecommons.org/publicdomain/zero/1.0/",
        ["CC0-1.0"],
        "public_domain",
    ),
    (
        "Es ist lizenziert unter Creative Commons Namensnennung 4.0, mit Ausnahme der Fotos.",
        ["CC-BY-4.0"],
        "permissive",
    ),
    ("Ce document est publié sous licence CC BY-SA 4.0.", ["CC-BY-SA-4.0"], "copyleft"),
    (
        "Esta obra está bajo una licencia Creative Commons Atribución-NoComercial 4.0.",
        ["CC-BY-NC-4.0"],
        "non_commercial",
    ),
    (
        "The campus is governed by the MIT Corporation and has simple software.",
        [],
        "none",
    ),
    ("At MIT I lost my driving licence.", [], "unknown"),
    ("Take the software as is, said the Apache pilot.", [], "none"),
    (
        f"{generate_prose(0, 100_000)}\nLicense: MIT. License: MIT.",
        ["MIT"],
        "permissive",
    ),
    ("license " * 50_000 + "\n" * 50_000, [], "unknown"),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]


@pytest.fixture(scope="module")
def scanned(spark):
    return collect_by_id(
        scan_licenses(make_documents(spark, (text for text, *_ in CASES))).drop("text")
    )


@pytest.mark.parametrize("at", range(len(CASES)))
def test_detects_licenses_and_category(scanned, at):
    assert (scanned[at].licenses, scanned[at].license_category) == CASES[at][1:]


def test_sentence_ids_are_in_document_order(scanned):
    (row,) = (row for row in scanned.values() if row.licenses == ["BSD-2-Clause"])
    expected = ["COPYRIGHT", "RESERVED", "BSD_PERMISSION", "BSD_SOURCE", "BSD_BINARY"]
    assert row.license_sentences == expected


def test_full_license_texts_match_only_their_own_license(spark):
    license_dir = Path("/usr/share/common-licenses")
    suffix_by_file = {"GFDL-1.2": "-only", "GFDL-1.3": "-only", "LGPL-2.1": "-only"}
    suffix_by_file |= dict.fromkeys(
        ["GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3"], ".0-only"
    )
    suffix_by_file |= dict.fromkeys(["Apache-2.0", "CC0-1.0", "MPL-1.1", "MPL-2.0"], "")
    if not all((license_dir / name).exists() for name in suffix_by_file):
        pytest.skip("This system does not ship the licence texts")
    texts = ((license_dir / name).read_text() for name in suffix_by_file)
    actual = [
        row.licenses for row in scan_licenses(make_documents(spark, texts)).collect()
    ]
    assert actual == [[name + suffix] for name, suffix in suffix_by_file.items()]


def test_scan_matches_reference_implementation(
    spark, scanned, small_tables, small_texts
):
    case_texts = {
        doc_id: text
        for doc_id, (text, *_) in enumerate(CASES)
        if len(text or "") < 10_000
    }
    query_rows = collect_by_id(queries.document_licenses(spark, small_tables))
    for texts, rows in ((case_texts, scanned), (small_texts, query_rows)):
        for doc_id, text in texts.items():
            assert (rows[doc_id].licenses, rows[doc_id].license_sentences) == scan(text)


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents(spark, ["License: MIT"]), "row", "licenses"
    )
    result_df = scan_licenses(docs_df.union(docs_df))
    assert [(row.licenses, row.row) for row in result_df.collect()] == [
        (["MIT"], {"k": "row"})
    ] * 2
    assert scan_licenses(docs_df.limit(0)).collect() == []


def test_query_detects_exactly_the_expected_licenses(spark, small_tables, small_texts):
    license_by_notice = {
        "MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0-only",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": RESERVED,
    }
    result_df = queries.document_licenses(spark, small_tables)
    assert_native_plan(result_df)
    actual = {
        doc_id: set(row.licenses) for doc_id, row in collect_by_id(result_df).items()
    }
    assert any(actual.values()) and actual == {
        doc_id: {
            license_id
            for notice, license_id in license_by_notice.items()
            if notice in text
        }
        for doc_id, text in small_texts.items()
    }
