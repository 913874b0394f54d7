"""Byte-level BPE: encoding by a priority queue of merge ranks, decoding by concatenation."""

import heapq
import json
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from kithgraph.llm.batches import to_list_array, make_arrow_udf, lengths_to_offsets
from kithgraph.llm.frames import add_struct_fields, sanitized_text
from kithgraph.llm.vocabularies import read_tokenizer_definition
from kithgraph.llm.word_memo import CACHE_SLICE_BYTES, WordTokenCache

# The regex that byte-level tokenizers use to split text into pre-tokens. Merges apply within each pre-token.
PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_TOMBSTONE = -1


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes represent themselves; the rest use U+0100 onward."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def merge_symbols(
    symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply `merges`, a map of (left, right) to (rank, merged), lowest rank first and leftmost on ties.

    The symbols form a doubly linked list, and every mergeable adjacent pair is queued in a heap. An
    entry becomes stale and is skipped once either of its symbols has been merged with another.
    """
    length = len(symbols)
    symbols = [*symbols, _TOMBSTONE]
    prev_pos = list(range(-1, length))
    next_pos = list(range(1, length + 2))
    heap = [
        (merge, pos)
        for pos in range(length - 1)
        if (merge := merges.get((symbols[pos], symbols[pos + 1])))
    ]
    heapq.heapify(heap)
    while heap:
        merge, pos = heapq.heappop(heap)
        right = next_pos[pos]
        if merges.get((symbols[pos], symbols[right])) != merge:
            continue
        symbols[pos], symbols[right] = merge[1], _TOMBSTONE
        next_pos[pos] = next_pos[right]
        prev_pos[next_pos[pos]] = pos
        for left in (prev_pos[pos], pos):
            if left >= 0 and (
                merge := merges.get((symbols[left], symbols[next_pos[left]]))
            ):
                heapq.heappush(heap, (merge, left))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


def _validate_byte_level_bpe(definition: dict) -> None:
    model = definition["model"]
    pretokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = [
        definition.get("normalizer"),
        pretokenizer.get("add_prefix_space"),
        not pretokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in definition["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        "merges" not in model
        or pretokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")


class ByteBpe:
    """A byte-level BPE tokenizer with its vocabulary, merges and special tokens."""

    def __init__(self, definition: dict):
        _validate_byte_level_bpe(definition)
        vocab = definition["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in definition["model"]["merges"]
        )
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._byte_ids = [
            vocab[character] for character in sorted(char_to_byte, key=char_to_byte.get)
        ]
        self._special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }

        id_to_bytes = {
            vocab[token]: bytes(map(char_to_byte.get, token))
            for token in vocab.keys() - self._special.keys()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        # Unknown ids map to the extra empty entry at the end.
        self._strings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._piece_pattern = regex.compile(PRETOKENIZER_PATTERN)
        self._opens_word = np.ones(256, bool)
        self._opens_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in self._special)]
        ] = False
        self._opens_word &= not any(" " in token for token in self._special)
        self._memo = WordTokenCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._memo.encode(
            self._words(texts),
            lambda words: [self._encode_word(word) for word in words],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._strings) - 1
        token_bytes = self._strings.take(
            np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
        )
        joined = pc.binary_join(
            to_list_array(ids.value_lengths().fill_null(0), token_bytes), pa.scalar(b"")
        )
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _words(self, texts: pa.Array) -> pa.ListArray:
        """Split texts before each space that precedes a word. No pre-token or special token spans such a split."""
        encoded = texts.cast(pa.binary()).to_pylist()
        data = np.frombuffer(b"".join(encoded), np.uint8)
        bounds = lengths_to_offsets([len(text) for text in encoded])
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[self._opens_word[data[spaces + 1]]]] = is_boundary[
            bounds
        ] = True
        offsets = np.flatnonzero(is_boundary)
        words = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
        )
        return to_list_array(np.diff(np.searchsorted(offsets, bounds)), words)

    def _pieces(self, text: str) -> list[str]:
        if text.isprintable() or "Cn" not in map(unicodedata.category, text):
            return self._piece_pattern.findall(text)
        # Regex engines disagree on recently added Unicode letters, so fall back to the `tokenizers` engine.
        pretokenizer = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(PRETOKENIZER_PATTERN), "isolated"
        )
        return [pretoken for pretoken, _ in pretokenizer.pre_tokenize_str(text)]

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for part in self._special_pattern.split(word):
            if part in self._special:
                ids.append(self._special[part])
                continue
            for pretoken in self._pieces(part):
                ids += merge_symbols(
                    [self._byte_ids[byte] for byte in pretoken.encode()], self._merges
                )
        return ids


def load_vocabulary(spark: SparkSession, path: str) -> ByteBpe:
    """Read a byte-level BPE vocabulary from a tokenizer JSON file."""
    return ByteBpe(json.loads(read_tokenizer_definition(spark, path)))


def encode(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add an `ids` column with the token ids of the full `text`, without a shuffle.

    Null or empty text yields an empty list. Special tokens in the text map to their ids, but none are inserted,
    and nothing is truncated or padded. All rows are kept, including duplicates; empty input gives empty output.
    """
    encode_udf = make_arrow_udf(
        docs.sparkSession, tokenizer.encode, "array<int>", CACHE_SLICE_BYTES
    )
    return docs.withColumn("ids", encode_udf(sanitized_text()))


def decode(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add a `decoded` column with the text decoded from `ids`, including special tokens.

    Null lists, null ids and unknown ids decode to an empty string. Invalid UTF-8 bytes become U+FFFD.
    """
    return df.withColumn(
        "decoded", make_arrow_udf(df.sparkSession, tokenizer.decode, "string")("ids")
    )


def round_trip(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Compute `decode(encode(docs))` in a single Python UDF, to validate a corpus during tokenization."""
    return_type = "ids array<int>, decoded string"
    round_trip_udf = make_arrow_udf(
        docs.sparkSession, tokenizer.round_trip, return_type, CACHE_SLICE_BYTES
    )
    return add_struct_fields(docs, round_trip_udf(sanitized_text()))
