"""Byte-level BPE encoder and decoder, implemented as constant-memory streaming transducers.

Future input can only change tokens within a bounded distance of the end of the text, and that
lookahead is determined by the merge list (Berglund and van der Merwe, 2023). Earlier tokens are
emitted immediately, so even an arbitrarily long word never has to be buffered in full.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa

_CACHED_WORDS = 1 << 18
_SHORT_WORD = 48
_RESUME_CHARACTERS = 2


def required_lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Return the number of bytes that must follow a token before it can no longer change.

    Future input propagates left through a chain of merges of increasing rank. Each merge may
    consume the token before the unstable suffix, so that token, merged or not, extends the suffix.
    `unstable_lengths[token]` is the maximum length of an unstable suffix that starts with `token`
    at the current rank.
    """
    unstable_lengths: dict[bytes, int] = {}
    operands: set[bytes] = set()
    for left, right in merges:
        if left + right in operands:
            raise ValueError(
                f"The merge list uses {left + right!r} before a merge that makes it"
            )
        operands.update((left, right))
        suffix_length = len(left) + unstable_lengths.get(right, 0)
        for token in (left, left + right):
            unstable_lengths[token] = max(unstable_lengths.get(token, 0), suffix_length)
    return max(unstable_lengths.values(), default=0)


class BpeModel:
    """A byte-level BPE vocabulary with its ranked merges and pre-tokenization pattern."""

    def __init__(
        self,
        vocabulary: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
        word_pattern: str,
    ) -> None:
        self.special_tokens = dict(special_tokens)
        self.word_pattern = word_pattern
        self.token_bytes = {token: data for data, token in vocabulary.items()}
        self.token_bytes |= {
            token: text.encode() for text, token in special_tokens.items()
        }
        self.lookahead = required_lookahead(merges)
        self.window = self.lookahead + 2 * max(map(len, vocabulary))
        self._byte_ids = [vocabulary[bytes([byte])] for byte in range(256)]
        self._ranks = {
            (vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)
        }
        self._merged = [vocabulary[left + right] for left, right in merges]

    def advance(self, word: bytes, is_complete: bool) -> tuple[array, bytes]:
        """Return the word's stable token ids and its pending bytes (less than one window)."""
        ids, start = array("i"), 0
        while len(word) - start >= self.window:
            stable_end = start + self.window - self.lookahead
            for token in self._merge(word[start : start + self.window]):
                if start + len(self.token_bytes[token]) > stable_end:
                    break
                ids.append(token)
                start += len(self.token_bytes[token])
        if not is_complete:
            return ids, word[start:]
        ids.fromlist(self._merge(word[start:]))
        return ids, b""

    def _merge(self, window: bytes) -> list[int]:
        """Repeatedly apply the lowest-rank merge, leftmost first, until none applies."""
        get_rank = self._ranks.get
        no_merge = len(self._merged)
        ids = list(map(self._byte_ids.__getitem__, window))
        ranks = list(map(get_rank, pairwise(ids), repeat(no_merge)))
        while ranks and (min_rank := min(ranks)) != no_merge:
            index = ranks.index(min_rank)
            token = ids[index] = self._merged[min_rank]
            del ids[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((ids[index - 1], token), no_merge)
            if index < len(ranks):
                ranks[index] = get_rank((token, ids[index + 1]), no_merge)
        return ids


class _WordEncodingCache(dict):
    """Maps complete words to packed token ids, caching a bounded number of short words."""

    def __init__(self, model: BpeModel) -> None:
        self._advance = model.advance

    def __missing__(self, word: str) -> bytes:
        ids = self._advance(word.encode(), True)[0].tobytes()
        if len(word) <= _SHORT_WORD:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class StreamEncoder:
    """Incrementally encodes text to token ids. The output is independent of chunk boundaries."""

    def __init__(self, model: BpeModel) -> None:
        special_tokens = sorted(model.special_tokens, key=len, reverse=True)
        self._model = model
        self._split = re.compile(model.word_pattern).findall
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._special_prefix = len(special_tokens[0]) - 1 if special_tokens else 0
        self._encoded = _WordEncodingCache(model)
        self._text, self._open_word = "", b""

    @property
    def pending(self) -> int:
        """The total number of buffered characters and bytes."""
        return len(self._text) + len(self._open_word)

    def feed(self, chunk: str, final: bool = False) -> array:
        """Consume `chunk` and return the newly stable ids. `final` flushes and resets the state."""
        text = self._text + chunk
        start = 0
        ids = array("i")
        safe_end = len(text) if final else max(len(text) - self._special_prefix, 0)
        for special_match in self._specials.finditer(text):
            if special_match.start() >= safe_end:
                break
            self._emit(self._split(text, start, special_match.start()), ids)
            ids.append(self._model.special_tokens[special_match[0]])
            start = special_match.end()
        safe_end = max(start, safe_end)
        words = self._split(text, start, safe_end)
        if final:
            self._emit(words, ids)
            self._text = ""
        elif words and len(words[-1]) > _SHORT_WORD:
            # The word pattern only needs the tail of a long word to resume matching it.
            head = words[-1][:-_RESUME_CHARACTERS]
            tail = words[-1][-_RESUME_CHARACTERS:]
            self._emit(words[:-1], ids)
            stable, self._open_word = self._model.advance(
                self._open_word + head.encode(), False
            )
            ids.extend(stable)
            self._text = tail + text[safe_end:]
        else:
            # Buffer two words: the last may grow, and may form a contraction with the previous one.
            self._emit(words[:-2], ids)
            self._text = "".join(words[-2:]) + text[safe_end:]
        return ids

    def _emit(self, words: list[str], ids: array) -> None:
        if words and self._open_word:
            rest, self._open_word = self._model.advance(
                self._open_word + words[0].encode(), True
            )
            ids.extend(rest)
            words = words[1:]
        ids.frombytes(b"".join(map(self._encoded.__getitem__, words)))


class StreamDecoder:
    """Incrementally decodes token ids to text, buffering only an incomplete UTF-8 sequence.

    Invalid byte sequences are replaced with U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, model: BpeModel) -> None:
        tokens = range(max(model.token_bytes) + 1)
        self._bytes = pa.array([model.token_bytes.get(token, b"") for token in tokens])
        self._unfinished = b""

    def feed(self, ids: Sequence[int], final: bool = False) -> str:
        """Consume `ids` and return the completed text. `final` flushes and resets the state."""
        ids = np.asarray(ids, np.int32)
        tokens = self._bytes.take(ids[(ids >= 0) & (ids < len(self._bytes))])
        data = (
            self._unfinished
            + tokens.buffers()[-1][: tokens.total_values_length].to_pybytes()
        )
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._unfinished = data[consumed:]
        return text
