"""Compare decoded paragraph sketch differences with exact set differences."""

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from hazeline.llm.paragraph_sketch import (
    DEFAULT_WIDTH,
    compare_fingerprints,
    compare_versions,
    paragraph_fingerprint,
)
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    make_dataframe,
    with_conflicting_columns,
)


def paragraphs(start: int, stop: int) -> str:
    return "\n".join(f"Paragraph number {i}." for i in range(start, stop))


def hash_paragraphs(text: str | None) -> set[int]:
    lines = filter(None, map(bytes.strip, (text or "").encode().split(b"\n")))
    return {int.from_bytes(xxh64_digest(line, 42), signed=True) for line in lines}


def reference_changes(old: str | None, new: str | None) -> tuple:
    before = hash_paragraphs(old)
    after = hash_paragraphs(new)
    similarity = len(before & after) / len(before | after) if before | after else 1.0
    return sorted(before - after), sorted(after - before), similarity


def make_version_pairs(spark, pairs):
    return make_dataframe(spark, "old string, new string", pairs).repartition(2)


@pytest.mark.parametrize("width", [1, DEFAULT_WIDTH])
def test_decoding_recovers_exact_paragraph_differences(spark, width):
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        *((paragraphs(0, size), paragraphs(size // 3, size + 5)) for size in range(80)),
        ("a\nb\na", " b \r\n\na"),
        (paragraphs(0, 20_000), paragraphs(1, 20_001)),
        (paragraphs(0, 3000), paragraphs(2000, 6000)),
    ]
    result_df = compare_versions(
        make_version_pairs(spark, pairs), "old", "new", width=width
    )
    assert_native_plan(result_df)
    rows = result_df.collect()
    assert len(rows) == len(pairs)
    for old, new, changes in rows:
        assert (changes.removed, changes.added, changes.likeness) == reference_changes(
            old, new
        )
        assert (changes.old_fingerprint == changes.new_fingerprint) == (
            changes.likeness == 1
        )
        assert len(changes.old_fingerprint) < 130 * width
    widths = {(old, new): changes.width for old, new, changes in rows}
    assert widths[pairs[-2]] <= 16 and widths[pairs[-1]] >= 4096


def test_stored_fingerprints_recover_small_differences(spark):
    base = paragraphs(0, 1000)
    pairs = [(base, paragraphs(3, 1004)), (None, "x"), (base, paragraphs(500, 1500))]
    fingerprints_df = make_version_pairs(spark, pairs).withColumns(
        {"a": paragraph_fingerprint("old"), "b": paragraph_fingerprint("new")}
    )
    width_mismatch = compare_fingerprints("a", paragraph_fingerprint("new", 8))
    rows = fingerprints_df.select(
        "new", compare_fingerprints("a", "b"), width_mismatch
    ).collect()
    actual = {new: changes for new, changes, _ in rows}
    for old, new in pairs[:2]:
        assert actual[new][:3] == reference_changes(old, new)
    assert actual[pairs[2][1]].likeness is None and {row[2] for row in rows} == {None}


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    df = with_conflicting_columns(
        make_version_pairs(spark, [("a\nb", "a")] * 2), "changes", "table", "width"
    )
    result_df = compare_versions(df, "old", "new")
    assert result_df.columns == df.columns
    fingerprint_matches = F.col("changes.old_fingerprint") == paragraph_fingerprint(
        "old"
    )
    assert (
        result_df.select("changes.likeness", fingerprint_matches).collect()
        == [(0.5, True)] * 2
    )
    assert compare_versions(df.limit(0), "old", "new").collect() == []
