"""Archives of records compressed individually with a shared Zstandard dictionary.

Files use the ``.warc.zst`` layout: a skippable frame containing the dictionary, then one frame per
record, which allows random access by offset. I/O goes through Spark's built-in writer and reader,
so any Spark-supported file system works and only committed task attempts leave output files.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.batches import SLICE_BYTES
from hazeline.sources.files import Folder
from hazeline.workspace import run_concurrently

SUFFIX = ".warc.zst"
TARGET_ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 110 << 10

_SKIPPABLE_HEADER = "<II"
_SKIPPABLE_MAGIC = 0x184D2A50
_DICTIONARY_MAGIC = 0x184D2A5D
_MIN_SAMPLES = 16
_READ_BYTES = 8192
_MAX_CONCURRENT_RENAMES = 32
# Marker files: Spark's means all part files are written; ours means they are all renamed.
_WRITTEN, _COMPLETE = "_SUCCESS", "_COMPLETE"


def train_dictionary(samples: list[bytes], max_bytes: int = DICTIONARY_BYTES) -> bytes:
    """Train a dictionary of at most `max_bytes`, repeating samples if the trainer needs more."""
    if not samples:
        return b""
    samples = samples * -(-_MIN_SAMPLES // len(samples))
    max_bytes = min(max_bytes, max(sum(map(len, samples)) // 20, 1024))
    return zstandard.train_dictionary(max_bytes, samples, k=256, d=8).as_bytes()


def write_archives(
    records_df: DataFrame,
    path: str,
    dictionary: bytes,
    level: int = 6,
    archive_bytes: int = TARGET_ARCHIVE_BYTES,
) -> None:
    """Write the binary `record` column to a new folder, rolling over files at `archive_bytes`.

    If a previous run wrote all its files but did not finish renaming them, resume at the rename step.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compression_dict = (
            zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        )
        compressor = zstandard.ZstdCompressor(
            level, compression_dict, write_checksum=True
        )
        frames = (
            compressor.compress(record.as_py())
            for batch in batches
            for record in batch["record"]
        )
        for group in _group_by_size(
            ((frame, len(frame)) for frame in frames), archive_bytes
        ):
            yield pa.record_batch(
                {"archive": pa.array([_build_archive(dictionary, group)], pa.binary())}
            )

    folder = Folder(records_df.sparkSession, path)
    if (folder / _COMPLETE).exists() or not (folder / _WRITTEN).exists():
        archives_df = records_df.select("record").mapInArrow(compress, "archive binary")
        writer = archives_df.select(F.col("archive").cast("string")).write
        writer.option("maxRecordsPerFile", 1).text(
            path, compression="none", lineSep="\n"
        )
    _rename_part_files(folder)
    (folder / _COMPLETE).create()


def _rename_part_files(folder: Folder) -> None:
    """Replace Spark's ``.txt`` extension with `SUFFIX`, concurrently since renames are I/O-bound."""

    def rename_files(filenames: list[str]) -> None:
        for name in filenames:
            (folder / name).rename(folder / (name.removesuffix(".txt") + SUFFIX))

    part_files = [name for name in folder.names() if name.endswith(".txt")]
    batches = (
        part_files[i::_MAX_CONCURRENT_RENAMES] for i in range(_MAX_CONCURRENT_RENAMES)
    )
    run_concurrently(
        folder.spark, (partial(rename_files, batch) for batch in batches if batch)
    )


def read_archives(spark: SparkSession, path: str, marked: bool = True) -> DataFrame:
    """Read each `record` in a folder of archives, with its `archive`, `offset` and `stored_bytes`.

    Raises an error if a frame is truncated or fails its checksum, or if the completion marker from
    `write_archives` is missing. Set `marked` to False to read folders written by other tools.
    """
    if marked and not (Folder(spark, path) / _COMPLETE).exists():
        raise FileNotFoundError(
            f"{path} is not marked {_COMPLETE}; run its write again"
        )
    output_cols = ("archive", "offset", "stored_bytes", "record")

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (archive_path.as_py(), *entry)
            for batch in batches
            for archive_path, content in zip(batch["path"], batch["content"])
            for entry in iter_archive_records(content.as_buffer())
        )
        for group in _group_by_size(((row, len(row[-1])) for row in rows), SLICE_BYTES):
            yield pa.record_batch([list(column) for column in zip(*group)], output_cols)

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    schema = "archive string, offset long, stored_bytes long, record binary"
    return files_df.select("path", "content").mapInArrow(decompress, schema)


def iter_archive_records(
    content: bytes | pa.Buffer,
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed size and decompressed content of each record in an archive."""
    data, position = memoryview(content).cast("B"), 0
    decompressor = zstandard.ZstdDecompressor()
    while (start := position) < len(data):
        magic, size = struct.unpack_from(_SKIPPABLE_HEADER, data, start)
        if magic & ~0xF == _SKIPPABLE_MAGIC:
            position += struct.calcsize(_SKIPPABLE_HEADER) + size
            if magic == _DICTIONARY_MAGIC:
                decompressor = _create_decompressor(
                    bytes(data[position - size : position])
                )
            continue
        frame_decoder = decompressor.decompressobj()
        parts = []
        while not frame_decoder.eof:
            if not (chunk := data[position : position + _READ_BYTES]):
                raise ValueError(f"The archive ends inside the record at byte {start}")
            parts.append(frame_decoder.decompress(chunk))
            position += len(chunk) - len(frame_decoder.unused_data)
        yield start, position - start, b"".join(parts)


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    """Create a decompressor from `dictionary`, which other writers may have stored compressed."""
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _build_archive(dictionary: bytes, frames: list[bytes]) -> bytes:
    """Build an archive, ending with a skippable frame that absorbs the newline Spark appends."""
    dictionary_frame = (
        struct.pack(_SKIPPABLE_HEADER, _DICTIONARY_MAGIC, len(dictionary)) + dictionary
    )
    trailer = struct.pack(_SKIPPABLE_HEADER, _SKIPPABLE_MAGIC, 1)
    return b"".join((dictionary_frame if dictionary else b"", *frames, trailer))


def _group_by_size(
    sized_items: Iterable[tuple[object, int]], target_size: int
) -> Iterator[list]:
    group, group_size = [], 0
    for item, size in sized_items:
        group.append(item)
        group_size += size
        if group_size >= target_size:
            yield group
            group, group_size = [], 0
    if group:
        yield group
