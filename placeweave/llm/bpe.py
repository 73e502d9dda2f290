"""Byte-level BPE encoding and decoding of whole texts. Neither requires a shuffle."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from placeweave.llm.batches import to_list_array, sliced_udf, sanitized_text
from placeweave.llm.frames import with_struct_fields
from placeweave.llm.merges import MergeTable
from placeweave.llm.pretokenizer import Pretokenizer
from placeweave.schemas import require_columns
from placeweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

DECODE_BATCH_SIZE = 2**19


class BpeTokenizer:
    """A byte-level BPE tokenizer loaded from a JSON file in the ``tokenizers`` library's format.

    As in that library, a special token's string in the input is encoded as that token, unless
    ``match_special_tokens`` is false. Any other tokenizer type raises ``ValueError``.
    """

    def __init__(self, path: str | Path, *, match_special_tokens: bool = True) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
        model = config["model"]
        added_tokens = config["added_tokens"]
        vocab = {
            _token_to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = MergeTable(
            vocab, [tuple(map(_token_to_bytes, pair)) for pair in pairs]
        )

        literals = [
            token
            for token in added_tokens
            if match_special_tokens or not token["special"]
        ]
        self._literals = pa.array(
            [token["content"] for token in literals], pa.large_binary()
        )
        self._literal_ids = pa.array(
            [[token["id"]] for token in literals], pa.list_(pa.int32())
        )
        self._pretokenizer = Pretokenizer(self._literals.to_pylist())

        id_to_bytes = {token_id: token for token, token_id in vocab.items()}
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in added_tokens
        }
        # All unknown ids map to an extra empty entry at the end.
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as lists of token ids."""
        words, word_offsets = self._pretokenizer.split(texts)
        # Prepend the literals so that their dictionary indices line up with ``_literal_ids``.
        num_literals = len(self._literals)
        dict_array = pa.concat_arrays([self._literals, words]).dictionary_encode()
        encoded = self.merges.encode(dict_array.dictionary[num_literals:])
        ids_by_word = pa.concat_arrays([self._literal_ids, encoded]).take(
            dict_array.indices[num_literals:]
        )
        return to_list_array(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[word_offsets]
        )

    def decode_batch(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode lists of token ids into texts."""
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        end_offsets = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        texts = pc.binary_join(
            to_list_array(token_bytes, np.append(0, end_offsets)), b""
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )


def encode(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add ``token_ids`` by encoding ``text``, without adding tokens or truncating.

    Null or empty text produces no tokens. Runtime is roughly linear in the text length, even if
    the text is a single word. Duplicate rows are encoded independently.
    """
    require_columns(docs, ["text"], "documents")
    encode_udf = sliced_udf(tokenizer.encode_batch, "array<int>")
    return with_struct_fields(
        docs, struct(encode_udf(sanitized_text()).alias("token_ids"))
    )


def decode(encoded: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add ``decoded_text`` by decoding ``token_ids``, including special tokens.

    A null or empty list decodes to an empty string. Null and unknown ids are skipped, and invalid
    UTF-8 sequences become U+FFFD.
    """
    require_columns(encoded, ["token_ids"], "encoded documents")
    decode_udf = sliced_udf(tokenizer.decode_batch, "string", DECODE_BATCH_SIZE)
    return encoded.withColumn("decoded_text", decode_udf(col("token_ids")))


def round_trip(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using one Python worker per task instead of two."""
    require_columns(docs, ["text"], "documents")

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode_batch(texts)
        arrays = [ids, tokenizer.decode_batch(ids)]
        return pa.StructArray.from_arrays(arrays, ["token_ids", "decoded_text"])

    round_trip_udf = sliced_udf(
        encode_and_decode, "struct<token_ids:array<int>,decoded_text:string>"
    )
    return with_struct_fields(docs, round_trip_udf(sanitized_text()))


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    matching_rules = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type", "BPE") == "BPE"
        and pretokenizer.get("type") == "ByteLevel"
        and pretokenizer.get("use_regex", True)
        and not pretokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(map(model.get, unsupported_options))
        and not any(
            token[rule] for token in config["added_tokens"] for rule in matching_rules
        )
    )


# Vocabulary files store printable bytes as Latin-1 and map the rest to code points from U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_CODEPOINT_TO_BYTE = dict(enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES), 0x100))


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
