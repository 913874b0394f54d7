import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kithgraph.llm import queries
from kithgraph.llm.vocabularies import resolve_vocabulary_path
from kithgraph.llm.word_encoder import WordEncoder, supports_wordwise_encoding

FRAGMENTS = [
    *"aezJÉß1_.,!' \t\n\x01\x1c\x85\u00a0\u0301\u030c漢🙂",
    "word",
    "'s",
    "'ll",
    "...",
    "<|endoftext|>",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), min_size=8).map("".join)


@pytest.fixture(
    scope="module", params=[queries.PACKING_VOCABULARY, queries.BYTE_VOCABULARY]
)
def encoders(request):
    path = resolve_vocabulary_path(request.param)
    return WordEncoder(Path(path).read_bytes()), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=500)
@given(texts=st.lists(TEXTS, min_size=1))
def test_token_ids_match_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("added", [None, "new york", "ork", "u.s"])
def test_added_multiword_or_subword_token_disables_wordwise_encoding(added):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.PACKING_VOCABULARY))
    text = "from new york, u.s."
    tokenizer.add_tokens([added] if added else [])
    assert supports_wordwise_encoding(json.loads(tokenizer.to_str())) == (added is None)
    actual = WordEncoder(tokenizer.to_str().encode()).encode(pa.array([text]))
    assert actual.to_pylist() == [tokenizer.encode(text, add_special_tokens=False).ids]
