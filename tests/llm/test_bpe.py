import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kithgraph.llm import bpe, queries
from kithgraph.llm.vocabularies import resolve_vocabulary_path
from kithgraph.llm.word_memo import WordTokenCache
from tests.helpers import collect_by_key, make_df, read_table_rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS, get_physical_plan

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "a",
    "aaa",
    "7",
    "<|endoftext|>",
    "<",
    "\u0558",
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.load_vocabulary(spark, resolve_vocabulary_path(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_vocabulary_path(queries.BYTE_VOCABULARY))


def test_merges_by_rank_then_position_and_skips_stale_merges():
    merges = {(1, 1): (0, 5), (0, 1): (1, 6), (5, 1): (2, 7)}
    assert bpe.merge_symbols([0, 1, 1, 1], merges) == [0, 7]
    assert bpe.merge_symbols([1, 1, 1, 1, 0, 1], merges) == [5, 5, 6]
    assert bpe.merge_symbols([], merges) == []


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_tokenizers_library(vocabulary, library, texts):
    result = vocabulary.round_trip(pa.array(texts)).to_pylist()
    assert result == [
        {"ids": library.encode(text, add_special_tokens=False).ids, "decoded": text}
        for text in texts
    ]


def test_encodes_all_words_when_cache_is_full():
    cache = WordTokenCache(max_bytes=40)
    for batch in ([["a", "bb"], []], [["ccc", "a"], ["dddd", "ccc"]], [["dddd", "bb"]]):
        encoded = cache.encode(
            pa.array(batch),
            lambda uncached_words: [[len(word)] * len(word) for word in uncached_words],
        )
        assert encoded.to_pylist() == [
            [len(word) for word in words for _ in word] for words in batch
        ]


def test_round_trip_preserves_edge_case_rows(vocabulary, library, odd_docs, no_docs):
    result = bpe.decode(bpe.encode(odd_docs, vocabulary), vocabulary)
    rows = result.collect()
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_DOCUMENTS
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.decoded, row.label) == (row.text or "", "extra")
    assert "Exchange" not in get_physical_plan(result)
    assert bpe.round_trip(no_docs, vocabulary).collect() == []


def test_decode_handles_malformed_token_ids(spark, vocabulary, library):
    id_lists = [library.encode("a🙂").ids[:-1], [64, 10**6], []]
    df = make_df(
        spark,
        "ids array<bigint>",
        [(ids,) for ids in [*id_lists, None, [64, None, -1]]],
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row.decoded for row in bpe.decode(df, vocabulary).collect()] == [
        *expected,
        "",
        "a",
    ]


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(spark, resolve_vocabulary_path(queries.PACKING_VOCABULARY))


def test_token_digests_match_reference_on_sample_corpus(spark, corpus_dir, library):
    expected = {}
    for doc_id, text, *_ in read_table_rows(corpus_dir, "documents"):
        ids = library.encode(text, add_special_tokens=False).ids
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected[doc_id] = (len(ids), *digests)
    assert collect_by_key(queries.token_digests(spark, corpus_dir)) == expected
