"""Bounded-size character arrays used for classifier feature extraction."""

import codecs
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kithgraph.llm.batches import SLICE_BYTES, lengths_to_offsets

# Each window of a long text has this many characters of trailing context, plus one of leading context.
LOOKAHEAD = 64
WINDOW_BYTES = SLICE_BYTES

_ASCII_SPACE = re.compile(rb"\s")


class CharacterWindow:
    """Lowercased code points for a batch of texts, with a newline before and after each text.

    Features are extracted only at the `own` positions. In a window of a long text, the remaining
    positions are context, and `skipped` is the number of characters before the window and its context.
    """

    def __init__(
        self, texts: pa.Array, own: slice = slice(1, None), char_offset: int = 0
    ):
        # Arrow lowercases one character at a time, so positions stay aligned with the original texts.
        lowered = pc.utf8_lower(texts).to_pylist()
        self.codes = np.frombuffer(
            "\n".join(["", *lowered, ""]).encode("utf-32-le"), np.uint32
        )
        self.text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in lowered])
        self.own = np.zeros(len(self.codes), bool)
        self.skipped = char_offset
        self.own[own] = True
        self._present = np.flatnonzero(np.bincount(self.codes))

    def _where(self, predicate) -> np.ndarray:
        lookup = np.zeros(self._present[-1] + 1, bool)
        lookup[self._present] = [predicate(chr(code)) for code in self._present]
        return lookup.take(self.codes)

    def of_category(self, major_categories: str) -> np.ndarray:
        """Return a mask of the characters in the given Unicode major categories, such as L for letters."""
        return self._where(
            lambda character: unicodedata.category(character)[0] in major_categories
        )

    def among(self, characters: str) -> np.ndarray:
        return self._where(characters.__contains__)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.text_starts, positions, "right") - 1


def get_utf8_view(texts: pa.Array, row_index: int) -> np.ndarray:
    """Return a zero-copy view of one text's UTF-8 bytes."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(
        offsets,
        np.int64 if texts.type == pa.large_string() else np.int32,
        texts.offset + row_index + 2,
    )
    return np.frombuffer(data, np.uint8)[bounds[-2] : bounds[-1]]


def iter_text_chunks(data: np.ndarray) -> Iterator[str]:
    """Decode UTF-8 bytes incrementally, one window at a time."""
    chunks = (
        data[start : start + WINDOW_BYTES].tobytes()
        for start in range(0, len(data), WINDOW_BYTES)
    )
    return codecs.iterdecode(chunks, "utf-8")


def _split_at_word_boundaries(data: np.ndarray) -> Iterator[bytes]:
    start = 0
    while space_match := _ASCII_SPACE.search(data.data, start + WINDOW_BYTES):
        yield data[start : space_match.end()].tobytes()
        start = space_match.end()
    yield data[start:].tobytes()


def iter_words(data: np.ndarray) -> Iterator[bytes]:
    """Split a text on ASCII whitespace, holding only one window of words in memory at a time."""
    return chain.from_iterable(map(bytes.split, _split_at_word_boundaries(data)))


def is_single_long_text(texts: pa.Array) -> bool:
    return len(texts) == 1 and texts.nbytes > WINDOW_BYTES


def windows(texts: pa.Array) -> Iterator[CharacterWindow]:
    """Yield one window for a slice of texts, or successive windows if the slice is a single long text."""
    if not is_single_long_text(texts):
        yield CharacterWindow(texts)
        return
    prefix, char_offset = "", 0
    for chunk, next_chunk in pairwise(
        chain(iter_text_chunks(get_utf8_view(texts, 0)), [""])
    ):
        own = slice(
            1 + len(prefix), 1 + len(prefix) + len(chunk) if next_chunk else None
        )
        yield CharacterWindow(
            pa.array([prefix + chunk + next_chunk[:LOOKAHEAD]]),
            own,
            char_offset - len(prefix),
        )
        prefix = chunk[-1]
        char_offset = char_offset + len(chunk)


def extract_spans(data: np.ndarray, spans: np.ndarray) -> list[np.ndarray]:
    """Return the UTF-8 bytes of each (start, end) code point span, without decoding the full text."""
    byte_offsets = np.full(spans.shape, len(data))
    char_offset = 0
    for chunk_start in range(0, len(data), WINDOW_BYTES):
        char_starts = chunk_start + np.flatnonzero(
            data[chunk_start : chunk_start + WINDOW_BYTES] >> 6 != 0b10
        )
        in_chunk = (spans >= char_offset) & (spans < char_offset + len(char_starts))
        byte_offsets[in_chunk], char_offset = char_starts[
            spans[in_chunk] - char_offset
        ], char_offset + len(char_starts)
    return [data[start:end] for start, end in byte_offsets]
