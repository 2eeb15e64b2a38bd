"""Tokenize documents and split long ones into chunks that fit a training sequence."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hazeline.llm.batches import WordCache, bounded_slices, broadcast_per_worker
from hazeline.llm.columns import as_text

CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_ID_TYPE = np.dtype("<u4")
# Latin letters, excluding the dotted capital I, which lowercases to two characters.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250)))).replace("İ", "")
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]?)")


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_token_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each (`doc_id`, `text`) row and return one row per chunk, in `CHUNKS_SCHEMA`.

    `eos_token_id` is appended to every document, so a null or empty text yields only that token.
    Documents longer than `capacity` are split into full chunks and a final remainder. `start` is
    the chunk's token offset, and `ids` holds its token ids as little-endian uint32 values.
    Duplicate rows and null ids are processed normally, other columns are ignored, and empty input
    produces no chunks.

    `tokenizer_path` points to a ``tokenizer.json`` on the machine that submits the job. Set
    `by_word` if the tokenizer drops whitespace; each distinct word is then tokenized once, which
    is much faster.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encoder = _LazyTokenizer(Path(tokenizer_path).read_text(encoding="utf-8"), by_word)
    get_worker_encoder = broadcast_per_worker(docs.sparkSession, encoder)
    if by_word and not encoder.drops_white_space():
        raise ValueError(
            f"{tokenizer_path} keeps white space, so it cannot be applied by word"
        )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(batch["text"]):
                ids, end_offsets = get_worker_encoder().encode(batch["text"][rows])
                ids = np.insert(ids, end_offsets, eos_token_id).astype(
                    _ID_TYPE, copy=False
                )
                yield _build_chunk_batch(
                    batch["doc_id"][rows],
                    ids,
                    np.diff(end_offsets, prepend=0) + 1,
                    capacity,
                )

    texts_df = docs.select(F.col("doc_id").cast("long"), as_text("text").alias("text"))
    return texts_df.mapInArrow(chunk_batches, CHUNKS_SCHEMA)


class _LazyTokenizer:
    """A tokenizer that is initialized lazily, once per worker."""

    def __init__(self, tokenizer_json: str, by_word: bool) -> None:
        self._definition = tokenizer_json
        self._by_word = by_word

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's end offset."""
        if not self._by_word:
            ids = self._encode_each(texts.to_pylist())
            return ids.values.to_numpy(), ids.offsets.to_numpy()[1:]
        words = pc.ascii_split_whitespace(texts)
        ids = self._memo.lookup(words.values)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[words.offsets.to_numpy()[1:]],
        )

    def drops_white_space(self) -> bool:
        words = ["A", "tiny", "probe", ",", "1"]
        full_text_ids = self._encode_each(["A tiny\t probe\n,\r\n1 "])
        per_word_ids = self._encode_words(words)
        return full_text_ids.values.equals(per_word_ids.values)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _plain(self) -> PlainWordEncoder:
        return PlainWordEncoder(self._tokenizer)

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        return pa.array(list(map(self._plain.encode, words)), pa.list_(pa.uint32()))


class PlainWordEncoder:
    """Single-word encoder with a fast path that passes plain words directly to the tokenizer model.

    Most tokenizer time is spent on normalization, pre-tokenization and offset tracking. For Latin
    letters followed by at most one punctuation mark, these steps only map each letter and split
    off the punctuation. `verified` records whether this holds on probes covering every letter and
    mark. If it does not, and for all other words, encoding falls back to the full tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._spelling = {ord(letter): self._respelled(letter) for letter in _LETTERS}
        self._marks = {
            punct: self._encode_fully(punct) for punct in ("", *_PUNCTUATION)
        }
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probes = [_LETTERS + punct for punct in _PUNCTUATION] + [
            f"{letter}a{letter}" for letter in _LETTERS
        ]
        self.verified = not any(map(_PLAIN_WORD.fullmatch, added_tokens)) and all(
            self._encode_plain(*_PLAIN_WORD.fullmatch(word).groups())
            == self._encode_fully(word)
            for word in probes
        )

    def encode(self, word: str) -> list[int]:
        if self.verified and (match := _PLAIN_WORD.fullmatch(word)):
            return self._encode_plain(*match.groups())
        return self._encode_fully(word)

    def _encode_plain(self, letters: str, punct: str) -> list[int]:
        tokens = self._tokenize(letters.translate(self._spelling))
        return [token.id for token in tokens] + self._marks[punct]

    def _encode_fully(self, word: str) -> list[int]:
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _respelled(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(letter) if normalizer is not None else letter
        if pre_tokenizer is None:
            return text
        return "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_idx = (
        np.arange(len(doc_idx)) - (np.cumsum(chunk_counts) - chunk_counts)[doc_idx]
    )
    chunk_lengths = np.minimum(doc_lengths[doc_idx] - chunk_idx * capacity, capacity)
    offsets = (np.r_[0, np.cumsum(chunk_lengths)] * _ID_TYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": chunk_idx * capacity,
            "length": chunk_lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
    )
