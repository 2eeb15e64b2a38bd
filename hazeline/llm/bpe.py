"""Encoding and decoding columns with a byte-level BPE tokenizer."""

from __future__ import annotations

import json
import sys
from array import array
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from hazeline.llm.batches import broadcast_per_worker
from hazeline.llm.bpe_stream import BpeModel, StreamDecoder, StreamEncoder
from hazeline.llm.columns import as_text

CHUNK_SIZE = 16_384


def load_bpe(path: str) -> BpeModel:
    """Load a byte-level BPE model from a ``tokenizer.json`` on the driver.

    Truncation and padding settings are ignored. Other settings that would change the token IDs
    raise a `ValueError`.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(name) for name in unsupported)
        or any(
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    alphabet = _byte_alphabet()

    def to_bytes(token: str) -> bytes:
        return token.translate(alphabet).encode("latin-1")

    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    vocab = {
        to_bytes(token): token_id
        for token, token_id in model["vocab"].items()
        if token not in special_tokens
    }
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return BpeModel(
        vocab,
        [(to_bytes(a), to_bytes(b)) for a, b in merges],
        special_tokens,
        word_pattern(),
    )


def encode_texts(
    df: DataFrame, model: BpeModel, text_col: str = "text", output: str = "ids"
) -> DataFrame:
    """Encode the full text in `text_col` as token IDs, adding or replacing the `output` column.

    Null and empty texts produce empty arrays. Special tokens in the text map to their IDs, but
    none are inserted. Rows are processed independently without a shuffle: duplicates and other
    columns are preserved, and empty input produces empty output. Apart from the row and its IDs,
    memory use does not grow with text length.
    """
    get_model = broadcast_per_worker(df.sparkSession, model)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = StreamEncoder(get_model())
        for texts in batches:
            ids, offsets = array("i"), [0]
            for text in texts:
                for chunk, is_final in _iter_chunks(text.as_py()):
                    ids.extend(encoder.feed(chunk, is_final))
                offsets.append(len(ids))
            yield pa.ListArray.from_arrays(offsets, np.frombuffer(ids, np.int32))

    # Mark the UDF nondeterministic so Spark does not rerun it for every expression using the IDs.
    return df.withColumn(output, encode.asNondeterministic()(as_text(text_col)))


def decode_ids(
    df: DataFrame, model: BpeModel, ids_col: str = "ids", output: str = "text"
) -> DataFrame:
    """Decode the token IDs in `ids_col` to text, adding or replacing the `output` column.

    A null array decodes to an empty string. Null and unknown IDs are skipped, special tokens decode
    to their literal text, and invalid UTF-8 becomes U+FFFD. Rows are preserved as in
    `encode_texts`.
    """
    get_model = broadcast_per_worker(df.sparkSession, model)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = StreamDecoder(get_model())

        def decode_row(token_ids: pa.ListScalar) -> str:
            chunks = _iter_chunks(token_ids.values.drop_null().to_numpy())
            return "".join(decoder.feed(chunk, is_final) for chunk, is_final in chunks)

        for batch in batches:
            yield pa.array(map(decode_row, batch), pa.string())

    return df.withColumn(
        output, decode(F.coalesce(ids_col, F.array()).try_cast("array<int>"))
    )


@cache
def word_pattern() -> str:
    """Build the standard byte-level BPE pre-tokenization regex.

    It matches contractions, letters, digits, other symbols and whitespace.
    """
    letters, digits, spaces = map(_unicode_class_members, (r"\p{L}", r"\p{N}", r"\s"))
    runs = "|".join(
        map(_char_run_pattern, (letters, digits, ~(letters | digits | spaces)))
    )
    space = _format_char_ranges(spaces)
    return f"'(?:s|t|re|ve|m|ll|d)| ?(?:{runs})|[{space}]+(?![^{space}])|[{space}]+"


def _unicode_class_members(name: str) -> np.ndarray:
    """Return a code point mask for a Unicode class as defined by the tokenizers library.

    Other regex engines use different Unicode versions.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    normalizer = normalizers.Replace(Regex(f"[^{name}]+"), "")
    members = normalizer.normalize_str(
        code_points.tobytes().decode("utf-32-le")
    ).encode("utf-32-le")
    return np.isin(np.arange(sys.maxunicode + 1), np.frombuffer(members, "<u4"))


def _char_run_pattern(members: np.ndarray) -> str:
    """Build a regex that matches a run of characters from the `members` mask.

    `re` checks ranges above U+FFFF one by one, so a fast path avoids them for text in the Basic
    Multilingual Plane (BMP).
    """
    bmp = _format_char_ranges(members[:0x10000])
    non_bmp = r"\U00010000-\U0010ffff"
    return f"[{bmp}]++(?![{non_bmp}])|(?=[{bmp}{non_bmp}])[{_format_char_ranges(members)}]+"


def _format_char_ranges(members: np.ndarray) -> str:
    ranges = np.flatnonzero(np.diff(members, prepend=False, append=False)).reshape(
        -1, 2
    )
    return "".join(rf"\U{start:08x}-\U{end - 1:08x}" for start, end in ranges)


def _byte_alphabet() -> dict[int, int]:
    """Map the tokenizer's placeholder code points back to unprintable bytes.

    Tokenizer files store printable bytes as is and number the rest from U+0100.
    """
    unprintable = (
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    )
    return dict(enumerate(unprintable, 0x100))


def _iter_chunks(data: str | np.ndarray) -> Iterator[tuple[str | np.ndarray, bool]]:
    for start in range(0, len(data), CHUNK_SIZE):
        yield data[start : start + CHUNK_SIZE], start + CHUNK_SIZE >= len(data)
