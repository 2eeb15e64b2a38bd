"""Fingerprints for detecting which paragraphs differ between two versions of a document.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of paragraph
digests. Subtracting two tables cancels the shared paragraphs. The difference is decoded by peeling
(Eppstein et al., 2011): a pure cell holds exactly one digest, and removing that digest can make
other cells pure. If peeling stalls, both sketches are rebuilt with more cells.

Tables are stored as sparse arrays of non-empty cells. Only Spark built-ins are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.columns import let, as_text

DEFAULT_WIDTH = 16
WIDTH_GROWTH_FACTOR = 4

_NUM_SUBTABLES = 3
_DIFFERENCE_FIELDS = ("removed", "added", "likeness", "width")
_MAX_WIDTH = 1 << 29
_PEELING_PASSES = 32
_TRIMMED_LINE = r"\S(?:[^\n]*\S)?"


def compare_versions(
    df: DataFrame,
    old_col: str,
    new_col: str,
    output_col: str = "changes",
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Compare two text columns, adding or replacing the struct column `output_col`.

    Fields: `old_fingerprint` and `new_fingerprint`; the sorted digests `removed` and `added`;
    `likeness`, the paragraphs' Jaccard similarity; and the `width` at which decoding succeeded.

    Null and blank texts have no paragraphs, and two such texts have similarity 1. Paragraph order
    and duplicate paragraphs are ignored. Rows are processed independently without a shuffle:
    duplicate rows and other columns are preserved, and empty input gives empty output.
    """
    if not 0 < width <= _MAX_WIDTH:
        raise ValueError(f"width must be from 1 to {_MAX_WIDTH}")
    retry_widths = [
        width * WIDTH_GROWTH_FACTOR**step
        for step in range(1, 30)
        if width * WIDTH_GROWTH_FACTOR**step <= _MAX_WIDTH
    ]

    def compare_digests(version_digests: Column) -> Column:
        def build_sketches(sketch_width: Column) -> Column:
            return F.transform(
                version_digests, lambda digests: _build_sketch(digests, sketch_width)
            )

        def retry_decode(diff: Column, retry_width: Column) -> Column:
            retried_diff = let(
                build_sketches(retry_width),
                lambda sketches: _decode_difference(sketches, retry_width),
            )
            return F.when(diff["likeness"].isNull(), retried_diff).otherwise(diff)

        def build_result(sketches: Column) -> Column:
            initial_diff = _decode_difference(sketches, F.lit(width))
            return let(
                F.aggregate(
                    F.lit(retry_widths).cast("array<int>"), initial_diff, retry_decode
                ),
                lambda diff: F.struct(
                    _serialize_sketch(sketches[0], width).alias("old_fingerprint"),
                    _serialize_sketch(sketches[1], width).alias("new_fingerprint"),
                    *(diff[name].alias(name) for name in _DIFFERENCE_FIELDS),
                ),
            )

        return let(build_sketches(F.lit(width)), build_result)

    versions = F.array(paragraph_digests(old_col), paragraph_digests(new_col))
    return df.withColumn(output_col, let(versions, compare_digests))


def paragraph_digests(text: Column | str) -> Column:
    """Return the distinct XXH64 digests of a text's paragraphs (trimmed, non-blank lines)."""
    paragraphs = F.regexp_extract_all(as_text(text), F.lit(_TRIMMED_LINE), 0)
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def paragraph_fingerprint(text: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """Return a text's sketch, serialized as a string of at most 3 * `width` cells."""
    return _serialize_sketch(
        _build_sketch(paragraph_digests(text), F.lit(width)), width
    )


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Compute `removed`, `added`, `likeness` and `width` from two stored fingerprints alone.

    If more paragraphs differ than the sketches can decode (about twice their width), `likeness` is
    null and the lists are incomplete. Returns null for null fingerprints or mismatched widths.
    """
    widths = [
        F.substring_index(fingerprint, ";", 1).cast("int") for fingerprint in (old, new)
    ]
    diff = let(
        F.array(_parse_sketch(old), _parse_sketch(new)),
        lambda sketches: _decode_difference(sketches, widths[0]),
    )
    return F.when(widths[0] == widths[1], diff)


def _make_cell(slot: Column, count: Column, digest: Column, checksum: Column) -> Column:
    fields = {"slot": slot, "count": count, "digest": digest, "check": checksum}
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _digest_to_cells(digest: Column, count: Column, width: Column) -> Column:
    """Map a digest to one cell per subtable. The hash includes the width, so resizing rehashes."""
    slots = (
        F.pmod(F.hash(digest, width + n), width) + width * n
        for n in range(_NUM_SUBTABLES)
    )
    return F.array(*(_make_cell(slot, count, digest, F.hash(digest)) for slot in slots))


def _sum_cells_by_slot(cells: Column) -> Column:
    """Sum cells per slot using sort-based aggregation, and drop those that cancel to zero."""

    def sum_runs(sorted_cells: Column) -> Column:
        def add_cell(acc: Column, i: Column) -> Column:
            cell = sorted_cells[i]
            xor_fields = (
                acc[name].bitwiseXOR(cell[name]) for name in ("digest", "check")
            )
            return _make_cell(cell["slot"], acc["count"] + cell["count"], *xor_fields)

        def sum_run(start: Column, end: Column) -> Column:
            total = F.aggregate(
                F.sequence(start + 1, end - 1), sorted_cells[start], add_cell
            )
            return F.when(end > start + 1, total).when(
                end.isNotNull(), sorted_cells[start]
            )

        run_boundaries = F.filter(
            F.sequence(F.lit(0), F.size(sorted_cells)),
            lambda i: ~F.get(sorted_cells, i - 1)["slot"].eqNullSafe(
                F.get(sorted_cells, i)["slot"]
            ),
        )
        return let(
            run_boundaries,
            lambda bounds: F.transform(
                bounds, lambda start, i: sum_run(start, F.get(bounds, i + 1))
            ),
        )

    return F.filter(
        let(F.sort_array(cells), sum_runs),
        lambda cell: (cell["count"] != 0)
        | (cell["digest"] != 0)
        | (cell["check"] != 0),
    )


def _build_sketch(digests: Column, width: Column) -> Column:
    return _sum_cells_by_slot(
        F.flatten(
            F.transform(
                digests, lambda digest: _digest_to_cells(digest, F.lit(1), width)
            )
        )
    )


def _decode_difference(sketches: Column, width: Column) -> Column:
    """Subtract the second sketch from the first and decode. `likeness` is null if cells remain."""
    old, new = sketches[0], sketches[1]
    negated = F.transform(
        new, lambda c: _make_cell(c["slot"], -c["count"], c["digest"], c["check"])
    )
    old_paragraph_count = (
        F.aggregate(old, F.lit(0), lambda acc, cell: acc + cell["count"])
        / _NUM_SUBTABLES
    )
    empty_array = F.array().cast("array<long>")

    def make_state(
        table: Column, removed: Column, added: Column, made_progress: Column
    ) -> Column:
        fields = {
            "table": table,
            "removed": removed,
            "added": added,
            "moving": made_progress,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def peel(state: Column, _: Column) -> Column:
        def find_pure_digests(count: int) -> Column:
            pure_cells = F.filter(
                state["table"],
                lambda c: (c["count"] == count) & (c["check"] == F.hash(c["digest"])),
            )
            return F.array_distinct(pure_cells["digest"])

        def remove_digests(decoded: Column) -> Column:
            inverse_cells = F.concat(
                F.transform(
                    decoded[0],
                    lambda digest: _digest_to_cells(digest, F.lit(-1), width),
                ),
                F.transform(
                    decoded[1], lambda digest: _digest_to_cells(digest, F.lit(1), width)
                ),
            )
            removed = F.concat(state["removed"], decoded[0])
            added = F.concat(state["added"], decoded[1])
            remaining_cells = _sum_cells_by_slot(
                F.concat(state["table"], F.flatten(inverse_cells))
            )
            made_progress = F.size(decoded[0]) + F.size(decoded[1]) > 0
            return make_state(
                F.when(made_progress, remaining_cells).otherwise(state["table"]),
                removed,
                added,
                made_progress,
            )

        return F.when(
            state["moving"],
            let(F.array(find_pure_digests(1), find_pure_digests(-1)), remove_digests),
        ).otherwise(state)

    def build_result(final_state: Column) -> Column:
        # A false-positive pure cell is peeled again with the opposite sign, so the two cancel out.
        removed = F.array_except(final_state["removed"], final_state["added"])
        added = F.array_except(final_state["added"], final_state["removed"])
        similarity = F.try_divide(
            old_paragraph_count - F.size(removed), old_paragraph_count + F.size(added)
        )
        return F.struct(
            F.sort_array(removed).alias("removed"),
            F.sort_array(added).alias("added"),
            F.when(
                F.size(final_state["table"]) == 0, F.coalesce(similarity, F.lit(1.0))
            ).alias("likeness"),
            width.alias("width"),
        )

    initial_state = make_state(
        _sum_cells_by_slot(F.concat(old, negated)),
        empty_array,
        empty_array,
        F.lit(True),
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PEELING_PASSES)), initial_state, peel, build_result
    )


def _serialize_sketch(sketch: Column, width: int) -> Column:
    """Serialize a sketch as ``width;slot,count,digest,check;...`` with decimal values."""
    cells = F.transform(
        sketch,
        lambda cell: F.concat_ws(
            ",",
            *(
                cell[name].cast("string")
                for name in ("slot", "count", "digest", "check")
            ),
        ),
    )
    return F.concat_ws(";", F.lit(str(width)), cells)


def _parse_sketch(fingerprint: Column | str) -> Column:
    def parse_cell(fields: Column) -> Column:
        slot, count, checksum = (fields[i].cast("int") for i in (0, 1, 3))
        return _make_cell(slot, count, fields[2].cast("long"), checksum)

    cells = F.regexp_extract_all(fingerprint, F.lit(";([^;]+)"))
    return F.transform(
        cells, lambda serialized: let(F.split(serialized, ","), parse_cell)
    )
