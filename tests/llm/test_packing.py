import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kithgraph.llm import queries
from kithgraph.llm.packing import Packer, Piece, pack_documents, explode_pieces
from kithgraph.llm.vocabularies import resolve_vocabulary_path
from tests.helpers import read_table_rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents


def make_document_piece(doc_id: int, length: int) -> Piece:
    return Piece(doc_id, 0, length, np.arange(length, dtype="<u4").tobytes())


def sequence_lengths(pieces) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id] and piece.length > 0
        end_offsets[piece.sequence_id] += piece.length
    return list(end_offsets.values())


def test_place_uses_best_fit_and_evicts_fullest_window_when_none_fits():
    packer = Packer(capacity=10, open_windows=2, max_padding=10)
    windows = []
    closed = [
        window
        for size in (5, 7, 2, 6)
        for window in packer.place(windows, make_document_piece(size, size))
    ]
    assert [
        [piece.doc_id for piece in window.pieces] for window in closed + windows
    ] == [[7, 2], [6], [5]]


@settings(deadline=None)
@given(st.lists(st.integers(1, 70)), st.integers(1, 5), st.integers(0, 20))
def test_packing_bounds_open_windows_and_padding_and_preserves_tokens(
    sizes, open_windows, max_padding
):
    packer, windows, closed = Packer(20, open_windows, max_padding), [], []
    for doc_id, size in enumerate(sizes):
        closed += packer.place(windows, make_document_piece(doc_id, size))
        assert len(windows) <= open_windows
    closed += packer.merge(windows)

    assert all(
        window.room == 20 - sum(map(len, window.pieces)) >= 0 for window in closed
    )
    assert sum(window.room > max_padding for window in closed) <= 1
    pieces = sorted(
        (piece for window in closed for piece in window.pieces),
        key=lambda p: (p.doc_id, p.start),
    )
    assert b"".join(piece.ids for piece in pieces) == b"".join(
        make_document_piece(0, size).ids for size in sizes
    )
    if max_padding == 20:
        assert len(pieces) == sum(-(-size // 20) for size in sizes)


def reference_packing(
    doc_sizes: list[tuple[int, int]], packer: Packer
) -> list[list[tuple]]:
    """Pack (doc_id, size) pairs into sequences of (doc_id, start, length), scanning all open windows for each piece."""

    def get_free_space(window: list[tuple]) -> int:
        return packer.capacity - sum(length for *_, length in window)

    def find_best_fit(piece: tuple) -> list | None:
        return min(
            (window for window in windows if get_free_space(window) >= piece[2]),
            key=get_free_space,
            default=None,
        )

    def place_piece(window: list, piece: tuple) -> tuple:
        doc_id, start, length = piece
        placed_length = min(length, get_free_space(window))
        windows.remove(window)
        windows.append([*window, (doc_id, start, placed_length)])
        return doc_id, start + placed_length, length - placed_length

    windows, closed = [], []
    for doc_id, size in doc_sizes:
        for start in range(0, size, packer.capacity):
            piece = doc_id, start, min(packer.capacity, size - start)
            if find_best_fit(piece) is None:
                if len(windows) == packer.open_windows and piece[2] < packer.capacity:
                    if (
                        get_free_space(min(windows, key=get_free_space))
                        > packer.max_padding
                    ):
                        piece = place_piece(min(windows, key=get_free_space), piece)
                    closed.append(min(windows, key=get_free_space))
                    windows.remove(closed[-1])
                windows.append([])
            place_piece(find_best_fit(piece), piece)
            if not get_free_space(windows[-1]):
                closed.append(windows.pop())

    unplaced_pieces = []
    while len(windows) > 1 and not unplaced_pieces:
        windows.remove(emptiest_window := max(reversed(windows), key=get_free_space))
        for piece in sorted(emptiest_window, key=lambda piece: -piece[2]):
            while (
                find_best_fit(piece) is None
                and max(map(get_free_space, windows)) > packer.max_padding
            ):
                piece = place_piece(max(reversed(windows), key=get_free_space), piece)
            if find_best_fit(piece) is None:
                unplaced_pieces.append(piece)
            else:
                place_piece(find_best_fit(piece), piece)
    return sorted(filter(None, [*closed, *windows, unplaced_pieces]))


@pytest.mark.parametrize("packer", [Packer(), Packer(1024, 4, 100)])
def test_packing_matches_reference_best_fit(spark, corpus_dir, packer):
    path = resolve_vocabulary_path(queries.PACKING_VOCABULARY)
    doc_ids, texts, *_ = zip(*read_table_rows(corpus_dir, "documents"))
    sizes = [
        len(encoding) + 1
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    sequences_df = pack_documents(
        spark.read.parquet(f"{corpus_dir}/documents.parquet").coalesce(1),
        path,
        2,
        packer,
    )
    actual = sorted(
        [piece[:3] for piece in row.pieces] for row in sequences_df.collect()
    )
    assert actual == reference_packing(list(zip(doc_ids, sizes)), packer)


@pytest.mark.parametrize("name", [queries.PACKING_VOCABULARY, queries.BYTE_VOCABULARY])
def test_every_token_of_edge_case_rows_is_packed_exactly_once(odd_docs, name):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    expected = Counter()
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 9]
        expected.update(
            (doc_id, len(token_ids), i, token) for i, token in enumerate(token_ids)
        )

    pieces = explode_pieces(
        pack_documents(odd_docs, resolve_vocabulary_path(name), 9, Packer(capacity=256))
    ).collect()
    assert max(sequence_lengths(pieces)) == 256
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + i, token)
        for piece in pieces
        for i, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    )


def test_token_ids_match_tokenizer_for_control_characters_and_isolated_combining_marks(
    spark,
):
    text = "a \x01 b\x01 \x01\x01 \u0301 's \u00a0 \x02 c"
    (piece,) = queries.pack_into_pieces(documents(spark, [(1, text)])).collect()
    expected = Tokenizer.from_file(
        resolve_vocabulary_path(queries.PACKING_VOCABULARY)
    ).encode(text, add_special_tokens=False)
    assert np.frombuffer(piece.ids, "<u4").tolist() == [*expected.ids, 2]


def test_empty_input_produces_no_sequences(no_docs):
    assert queries.pack_into_pieces(no_docs).collect() == []


def test_sample_corpus_packs_with_under_one_percent_padding(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.PACKING_VOCABULARY))
    tokens_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for doc_id, text, *_ in read_table_rows(corpus_dir, "documents")
    }
    pieces = queries.packing_layout(spark, corpus_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 4096
    assert (
        sum(map(len, tokens_by_doc.values()))
        == sum(lengths)
        > 0.99 * 4096 * len(lengths)
    )
