"""Test BPE encoding and decoding against the ``tokenizers`` library."""

from __future__ import annotations

import json
import random
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from placeweave.llm.bpe import BpeTokenizer, decode, encode, round_trip
from placeweave.llm.merges import MergeTable
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.texts import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    make_edge_case_rows,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"aest1٣é.' \n\t\0\x1c\x85\u00a0\u3000日😀",
    "'ll",
    "'re",
    "-" * 70,
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    return BpeTokenizer(tokenizer_path)


@pytest.fixture(scope="module")
def library(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


def encode_with_library(library, texts):
    return [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_encoding_matches_library_and_round_trips(tokenizer, library, texts):
    encoded = tokenizer.encode_batch(pa.array(texts))
    assert encoded.to_pylist() == encode_with_library(library, texts)
    assert tokenizer.decode_batch(encoded).to_pylist() == texts


def test_encoding_matches_library_across_unicode_planes(tokenizer, library):
    code_points = (
        cp for cp in range(0, sys.maxunicode, 37) if not 0xD800 <= cp < 0xE000
    )
    texts = [f"a{chr(cp)}'s {chr(cp)}1" for cp in code_points]
    assert tokenizer.encode_batch(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


def test_encoding_matches_library_for_very_long_words(tokenizer, library):
    texts = [
        "a" * 200_001,
        "".join(random.Random(0).choices("abcdef", k=200_000)),
        " " * 50_000,
    ]
    assert tokenizer.encode_batch(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


@pytest.mark.parametrize("seed", range(20))
def test_flags_exactly_the_incorrect_proposals_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 25:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            tokens.append("".join(pair))
            merges.append(pair)
    vocab = {bytes([byte]): byte for byte in range(256)}
    vocab |= {token.encode(): 256 + n for n, token in enumerate(tokens[3:])}
    table = MergeTable(
        vocab, [(left.encode(), right.encode()) for left, right in merges]
    )
    reference_model = models.BPE(
        {token: vocab[token.encode()] for token in tokens}, merges
    )

    words = [
        "".join(rng.choices(tokens, k=rng.choice([1, 2, 4, 60]))) for _ in range(300)
    ]
    expected = [
        [token.id for token in reference_model.tokenize(word)] for word in words
    ]
    proposed, offsets = table.propose(pa.array(words))
    mismatches = [
        n
        for n in range(300)
        if proposed[offsets[n] : offsets[n + 1]].tolist() != expected[n]
    ]
    assert table.failures(proposed, offsets).tolist() == mismatches
    assert table.encode(pa.array(words, pa.binary())).to_pylist() == expected


def test_special_tokens_can_be_encoded_as_plain_text(tokenizer, tokenizer_path):
    texts = pa.array(["<|endoftext|>"])
    plain_tokenizer = BpeTokenizer(tokenizer_path, match_special_tokens=False)
    assert tokenizer.encode_batch(texts).to_pylist() == [[50256]]
    assert plain_tokenizer.encode_batch(texts).to_pylist() == [
        [27, 91, 437, 1659, 5239, 91, 29]
    ]


def test_rejects_unsupported_tokenizer_config(tokenizer_path, tmp_path):
    config = json.loads(Path(tokenizer_path).read_text()) | {
        "normalizer": {"type": "NFC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        BpeTokenizer(tmp_path / "other.json")


def test_edge_case_rows_round_trip(frame, tokenizer, library):
    rows = make_edge_case_rows("It's here<|endoftext|>")
    docs = with_conflicting_columns(
        frame(rows, DOCS_SCHEMA), "token_ids", "decoded_text"
    )
    result = decode(encode(docs, tokenizer), tokenizer)
    expected = [
        (doc_id, encode_with_library(library, [text or ""])[0], text or "")
        for doc_id, text in rows
    ]
    assert_same_rows(result.select("doc_id", "token_ids", "decoded_text"), expected)
    assert_same_rows(round_trip(docs, tokenizer), result)
    assert_extra_columns_preserved(result)
    assert "Exchange" not in get_physical_plan(result)


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(
    frame, tokenizer, library
):
    partial_char_ids = encode_with_library(library, ["😀"])[0][:1]
    encoded = frame(
        [(None,), ([],), ([64, None, -1, 10**6, 65],), (partial_char_ids,)],
        "token_ids array<int>",
    )
    decoded = decode(encoded, tokenizer).select("decoded_text")
    assert_same_rows(
        decoded, [("",), ("",), ("ab",), (library.decode(partial_char_ids),)]
    )


def test_empty_input_returns_no_rows(documents, tokenizer):
    assert decode(encode(documents([]), tokenizer), tokenizer).collect() == []
