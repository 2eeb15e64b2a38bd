"""Tests for streaming BPE, using the tokenizers library as the reference."""

import hashlib
import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hazeline.llm import queries
from hazeline.llm.bpe import decode_ids, encode_texts, load_bpe
from hazeline.llm.bpe_stream import (
    BpeModel,
    StreamDecoder,
    StreamEncoder,
    required_lookahead,
)
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    make_dataframe,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t'srel1.é中🙂𝒜𝟘<|",
    "  ",
    "the",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
RUNS = [fragment * 70 for fragment in (" ", "\n", "'", "ab", "7", "é")]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS + RUNS) | st.text(max_size=3), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return load_bpe(tokenizer_dir / queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / queries.BYTE_TOKENIZER))


def encode_with_reference(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(text=TEXTS, size=st.sampled_from([1, 2, 5, 13, 64, 10_000]))
@settings(max_examples=400, deadline=None)
def test_encoding_is_independent_of_chunk_boundaries(model, library, text, size):
    encoder, ids = StreamEncoder(model), []
    for offset in range(0, len(text), size):
        ids += encoder.feed(text[offset : offset + size])
    assert ids + list(encoder.feed("", final=True)) == encode_with_reference(
        library, text
    )
    assert encoder.pending == 0


@pytest.mark.parametrize("alphabet", ["a", "etaoinshr", "-=", " ", "01", "ÃÂ", "中文"])
def test_encodes_very_long_word_in_constant_memory(model, library, alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=20_000))
    encoder, ids = StreamEncoder(model), []
    for offset in range(0, len(text), 100):
        ids += encoder.feed(text[offset : offset + 100])
        assert encoder.pending < model.window + 100
    assert ids + list(encoder.feed("", final=True)) == encode_with_reference(
        library, text
    )


def test_chained_merges_require_full_lookahead():
    merges = [(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    assert required_lookahead(merges) == 4 and required_lookahead(merges[::-1]) == 1
    with pytest.raises(ValueError, match="before"):
        required_lookahead([(b"ab", b"c"), (b"a", b"b")])


@pytest.mark.parametrize("seed", range(20))
def test_tokens_before_lookahead_window_are_stable(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 5:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    vocab = [bytes([byte]) for byte in range(256)] + tokens[2:]
    toy_model = BpeModel(
        {token: token_id for token_id, token in enumerate(vocab)}, merges, {}, ".+"
    )
    for text in map(bytes, product(b"ab", repeat=11)):
        expected_ids = toy_model.advance(text, True)[0]
        end_offset = 0
        for token_id, expected_id in zip(
            toy_model.advance(text[:9], True)[0], expected_ids
        ):
            end_offset += len(vocab[token_id])
            assert token_id == expected_id or end_offset > 9 - toy_model.lookahead


@given(st.lists(st.integers(0, 255) | st.integers(0, 50_300)), st.integers(1, 4))
@settings(deadline=None)
def test_decoding_arbitrary_ids_matches_reference(model, library, ids, size):
    decoder = StreamDecoder(model)
    text = "".join(
        decoder.feed(ids[offset : offset + size]) for offset in range(0, len(ids), size)
    )
    assert text + decoder.feed([], final=True) == library.decode(
        ids, skip_special_tokens=False
    )


def test_dataframe_round_trip_handles_edge_case_texts(spark, model, library):
    code_points = [*range(0x500, 0xD00), *range(0x11000, 0x12000)]
    multiscript_text = "".join(f"a{chr(code_point)}1" for code_point in code_points)
    texts = [
        *EDGE_CASE_TEXTS,
        multiscript_text,
        generate_prose(0, 30_000),
        "same",
        "same",
    ]
    encoded_df = encode_texts(
        with_conflicting_columns(make_documents(spark, texts), "ids", "decoded"), model
    )
    actual = (
        decode_ids(encoded_df, model, output="decoded")
        .select("ids", "decoded")
        .collect()
    )
    assert actual == [
        (encode_with_reference(library, text), text or "") for text in texts
    ]
    assert (
        decode_ids(encode_texts(make_documents(spark, []), model), model).collect()
        == []
    )


def test_decoding_skips_null_arrays_and_null_or_unknown_ids(spark, model):
    df = make_dataframe(
        spark, "ids array<long>", [(None,), ([],), ([64, None, -1, 99_999, 2**40, 65],)]
    )
    assert [row.text for row in decode_ids(df, model).collect()] == ["", "", "ab"]


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        load_bpe(tokenizer_dir / queries.WORD_TOKENIZER)


def test_query_digests_match_reference(spark, small_tables, small_texts, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = encode_with_reference(library, text)
        payloads = (
            ",".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload.encode()).hexdigest() for payload in payloads),
        )

    actual = queries.bpe_round_trip(spark, small_tables).collect()
    assert sorted(actual) == sorted(
        build_expected_row(*item) for item in small_texts.items()
    )
