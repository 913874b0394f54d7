"""Tokenize each distinct word once when that produces the same token ids as tokenizing the whole text."""

import json
import re
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from kithgraph.llm.batches import to_list_array, slice_batch
from kithgraph.llm.word_memo import WordTokenCache

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_DIVIDER, _WORDS_PER_LINE = "\x01", 100

# Tokenizer pipeline steps known to process each word, and any trailing period or comma, independently.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRETOKENIZERS = [
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]
_BYTE_LEVEL_PRETOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}


def supports_wordwise_encoding(definition: dict) -> bool:
    """Return whether all tokenizer steps guarantee that a text's token ids are the concatenation of its words' ids."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            definition[component].get(sequence_key, [definition[component]])
            if definition.get(component)
            else []
        )

    splitter, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [None]
    return (
        splitter in _WORD_PRETOKENIZERS
        and remaining_steps in ([], [_BYTE_LEVEL_PRETOKENIZER])
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and not definition["model"].get("dropout")
        and all(
            re.fullmatch(r"[<\[][\w|/]+[>\]]", token["content"])
            for token in definition.get("added_tokens", [])
        )
    )


class WordEncoder:
    """Encodes word by word if the tokenizer definition supports it, and falls back to whole texts otherwise.

    The tokenizer is serialized as its file contents and built lazily on the workers that use it.
    """

    def __init__(self, definition: bytes):
        self._definition = definition
        self._memo = WordTokenCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return (
            self._encode_words(texts)
            if self._goes_by_word
            else self._encode_texts(texts)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _goes_by_word(self) -> bool:
        return supports_wordwise_encoding(json.loads(self._definition))

    def _tokenize(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            [
                pa.array(self._tokenize(batch.to_pylist()), _TOKEN_IDS_TYPE)
                for batch in slice_batch(texts)
            ]
        )

    def _encode_words(self, texts: pa.Array) -> pa.ListArray:
        # Split off periods and commas to avoid caching three variants of each word.
        spaced = pc.replace_substring_regex(texts, "([a-z])([.,])", r"\1 \2")
        return self._memo.encode(
            pc.ascii_split_whitespace(spaced), self._tokenize_words
        )

    def _tokenize_words(self, words: list[str]) -> pa.ListArray:
        """Tokenize each word. Words of only a-z need no normalization or pre-tokenization and go straight to the model."""
        is_ascii_lower = np.array(
            [word.isascii() and word.isalpha() and word.islower() for word in words]
        )
        words, model_tokenize = np.array(words, object), self._tokenizer.model.tokenize
        fast_path_ids = pa.array(
            [
                [token.id for token in model_tokenize(word)]
                for word in words[is_ascii_lower]
            ],
            _TOKEN_IDS_TYPE,
        )
        all_ids = pa.concat_arrays(
            [self._tokenize_as_lines(words[~is_ascii_lower].tolist()), fast_path_ids]
        )
        return all_ids.take(np.argsort(np.argsort(is_ascii_lower, kind="stable")))

    def _tokenize_as_lines(self, words: list[str]) -> pa.ListArray:
        """Tokenize words in delimited lines for speed, falling back to single words if the delimiter is ambiguous."""
        starts = range(0, len(words), _WORDS_PER_LINE)
        lines = (
            f" {_DIVIDER} ".join([*words[start : start + _WORDS_PER_LINE], ""])
            for start in starts
        )
        delimiter_ids, *ids_by_line = self._tokenize([_DIVIDER, *lines])
        ids = np.fromiter(chain.from_iterable(ids_by_line), np.int32)
        delimiter_positions = np.flatnonzero(np.isin(ids, delimiter_ids))
        if len(delimiter_ids) != 1 or len(delimiter_positions) != len(words):
            return pa.array(self._tokenize(words), _TOKEN_IDS_TYPE)
        return to_list_array(
            np.diff(delimiter_positions, prepend=-1) - 1,
            np.delete(ids, delimiter_positions),
        )
