r"""Vectorized pre-tokenization that splits batches of texts into words for byte-level BPE.

Splits are derived from the classes of adjacent characters and match the standard regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import itertools
import re
import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers import Regex, pre_tokenizers

from placeweave.llm.batches import to_byte_buffer
from placeweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


class Pretokenizer:
    """Splits texts by the pattern above, always treating each of the ``literals`` as one word."""

    def __init__(self, literals: Iterable[bytes]) -> None:
        longest_first = sorted(literals, key=len, reverse=True)
        self._literal = re.compile(
            b"|".join(map(re.escape, longest_first)) or rb"\A(?!)"
        )
        self._classes = _character_classes()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat binary array of the words in all texts, and each text's offsets into it."""
        data, offsets = to_byte_buffer(texts)
        literal_spans = _find_match_spans(self._literal, data, offsets)
        is_start = self._word_starts(data, np.union1d(offsets, literal_spans))
        for start, end in literal_spans:
            is_start[start + 1 : end] = False
        word_offsets = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        return words, np.searchsorted(word_offsets, offsets)

    def _word_starts(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of the offsets where words start. No rule applies across ``boundaries``."""
        classes = self._classes_by_byte(data)
        is_start, after_space = np.zeros((2, len(data) + 1), bool)
        is_start[1:-1] = classes[1:] != classes[:-1]
        after_space[1:] = is_start[1:] & (classes == _SPACE)
        is_start[boundaries], after_space[boundaries] = True, False

        # The last whitespace character before a word joins it if it is a space, else is split off.
        word_starts = np.flatnonzero(after_space)
        last_space = word_starts - 1
        is_start[word_starts[data[last_space] == ord(" ")]] = False
        while (is_continuation := data[last_space] >> 6 == 0b10).any():
            last_space -= is_continuation
        is_start[last_space] = True

        contraction_spans = _find_match_spans(_CONTRACTION, data, boundaries)
        apostrophe, end = contraction_spans[is_start[contraction_spans[:, 0]]].T
        is_start[apostrophe + 1], is_start[end] = False, True
        return is_start

    def _classes_by_byte(self, data: np.ndarray) -> np.ndarray:
        classes = self._classes[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = self._classes[code_points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return classes


def _find_match_spans(
    pattern: re.Pattern, data: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Return the start and end offsets of every match between consecutive ``boundaries``."""
    segments = itertools.pairwise(boundaries.tolist())
    spans = [
        match.span()
        for segment in segments
        for match in pattern.finditer(data, *segment)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _character_classes() -> np.ndarray:
    """Classify every code point using the Unicode version of the ``tokenizers`` library."""
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    code_points = np.arange(len(classes), dtype="<u4")
    code_points[0xD800:0xE000] = 0
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for plane, points in zip(
            classes.reshape(-1, 2**16), code_points.reshape(-1, 2**16)
        ):
            for _, (start, end) in splitter.pre_tokenize_str(
                points.tobytes().decode("utf-32-le")
            ):
                plane[start:end] = char_class
    return classes
