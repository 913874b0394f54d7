"""Online, bounded-memory packing of tokenized documents into training sequences."""

import bisect
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kithgraph.llm.batches import broadcast_model, iter_batch_slices
from kithgraph.llm.frames import sanitized_text
from kithgraph.llm.vocabularies import read_tokenizer_definition
from kithgraph.llm.word_encoder import WordEncoder
from kithgraph.llm.word_memo import CACHE_SLICE_BYTES, WordTokenCache
from kithgraph.plans.scratch import measure

# Token IDs are stored as little-endian unsigned integers of this many bytes.
ID_BYTES = 4
# Windows still open at the end of a task are merged in groups of roughly this size.
LEFTOVERS_PER_POOL = 256

_PIECE_TYPE = pa.struct(
    (name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens", "offset")
)
_WINDOW_SCHEMA = pa.schema(
    {"pieces": pa.list_(_PIECE_TYPE), "ids": pa.binary(), "open": pa.bool_()}
)
_FREE_SPACE_KEY = attrgetter("room")


@dataclass
class Piece:
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        return Piece(
            self.doc_id,
            self.start + start,
            self.doc_tokens,
            self.ids[start * ID_BYTES : end * ID_BYTES],
        )


@dataclass
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= len(piece)

    def top_up(self, piece: Piece) -> Piece:
        """Fill the window with a prefix of an oversized piece and return the remainder."""
        remainder = piece.part(self.room, len(piece))
        self.add(piece.part(0, self.room))
        return remainder


def _place_best_fit(windows: list[Window], piece: Piece) -> bool:
    """Add the piece to the best-fit window, or return False if none fits. Keeps `windows` sorted by free space."""
    index = bisect.bisect_left(windows, len(piece), key=_FREE_SPACE_KEY)
    if index == len(windows):
        return False
    window = windows.pop(index)
    window.add(piece)
    bisect.insort(windows, window, key=_FREE_SPACE_KEY)
    return True


@dataclass(frozen=True)
class Packer:
    """Best-fit bin packer for sequences of `capacity` tokens, with up to `open_windows` open per task.

    If a window is about to close with more than `max_padding` tokens free, a document is split to
    fill it. Set `max_padding` to `capacity` to split only documents that are longer than a sequence.
    """

    capacity: int = 4096
    open_windows: int = 64
    max_padding: int = 16

    def __post_init__(self):
        if min(self.capacity, self.open_windows) < 1 or self.max_padding < 0:
            raise ValueError(
                "capacity and open_windows must be positive, and max_padding not negative"
            )

    def place(self, windows: list[Window], document: Piece) -> Iterator[Window]:
        """Add a document to the open windows and yield any windows closed as a result."""
        for start in range(0, len(document), self.capacity):
            piece = document.part(start, start + self.capacity)
            while not _place_best_fit(windows, piece):
                if len(windows) == self.open_windows and len(piece) < self.capacity:
                    fullest = windows.pop(0)
                    if fullest.room > self.max_padding:
                        piece = fullest.top_up(piece)
                    yield fullest
                windows.append(Window(self.capacity))
            if not windows[0].room:
                yield windows.pop(0)

    def merge(self, partial_windows: Iterable[Window]) -> list[Window]:
        """Compact windows by moving pieces from the emptiest into the others while free space remains."""
        windows = sorted(partial_windows, key=_FREE_SPACE_KEY)
        while len(windows) > 1:
            overflow = Window(self.capacity)
            for piece in sorted(windows.pop().pieces, key=len, reverse=True):
                while not _place_best_fit(windows, piece):
                    if windows[-1].room <= self.max_padding:
                        overflow.add(piece)
                        break
                    piece = windows[-1].top_up(piece)
                    windows.insert(0, windows.pop())
            if overflow.pieces:
                return [*windows, overflow]
        return windows


def _to_batch(windows: Iterable[Window], still_open: bool = False) -> pa.RecordBatch:
    rows = []
    for window in windows:
        layout, offset = [], 0
        for piece in window.pieces:
            layout.append(
                (piece.doc_id, piece.start, len(piece), piece.doc_tokens, offset)
            )
            offset += len(piece)
        if layout:
            rows.append(
                {
                    "pieces": layout,
                    "ids": b"".join(piece.ids for piece in window.pieces),
                    "open": still_open,
                }
            )
    return pa.RecordBatch.from_pylist(rows, _WINDOW_SCHEMA)


def _to_window(row: dict, capacity: int) -> Window:
    window = Window(capacity)
    for piece in row["pieces"]:
        ids = row["ids"][
            piece["offset"] * ID_BYTES : (piece["offset"] + piece["length"]) * ID_BYTES
        ]
        window.add(Piece(piece["doc_id"], piece["start"], piece["doc_tokens"], ids))
    return window


def _tokenize_documents(
    batch: pa.RecordBatch, encoder: WordEncoder, end_id: int
) -> Iterator[Piece]:
    tokens = encoder.encode(batch["text"])
    end_id_bytes = end_id.to_bytes(ID_BYTES, "little")
    ids = tokens.values.to_numpy().astype(f"<u{ID_BYTES}")
    offsets = tokens.offsets.to_pylist()
    for doc_id, start, end in zip(batch["doc_id"].to_pylist(), offsets, offsets[1:]):
        yield Piece(doc_id, 0, end - start + 1, ids[start:end].tobytes() + end_id_bytes)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, packer: Packer = Packer()
) -> DataFrame:
    """Tokenize each document, append `end_id` and pack the tokens into (sequence_id, pieces, ids) rows.

    `ids` holds a sequence's unpadded token IDs. `pieces` maps them back to their documents as (doc_id,
    start, length, doc_tokens, offset). Tasks pack documents as they read them, so only windows still
    open at the end of a task are shuffled. The layout therefore depends on the input partitioning.

    Null or empty text produces only `end_id`, and long text spans multiple sequences. Each row is a
    separate document, even with a null or duplicate ID. Other columns are ignored, and empty input
    produces no sequences. Sequence IDs are unique but not consecutive.
    """
    spark = docs.sparkSession
    encoder = broadcast_model(
        spark, WordEncoder(read_tokenizer_definition(spark, tokenizer_path))
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, and every tokenizer thread would allocate its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        windows = []
        for batch in iter_batch_slices(batches, CACHE_SLICE_BYTES):
            documents = _tokenize_documents(batch, encoder.value, end_id)
            yield _to_batch(
                window
                for document in documents
                for window in packer.place(windows, document)
            )
        yield _to_batch(windows, still_open=True)

    def merge_pool(partial_windows: pa.Table) -> pa.Table:
        partial_windows = partial_windows.sort_by("sequence_id")
        merged = _to_batch(
            packer.merge(
                _to_window(row, packer.capacity) for row in partial_windows.to_pylist()
            )
        )
        sequence_ids = partial_windows["sequence_id"][: len(merged)]
        return pa.table(
            {
                "sequence_id": sequence_ids,
                "pieces": merged["pieces"],
                "ids": merged["ids"],
            }
        )

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    windows = texts.mapInArrow(pack_partition, from_arrow_schema(_WINDOW_SCHEMA))
    # Materialize so that a task retry cannot change windows that another task has already read.
    packed, stats = measure(
        windows.withColumn("sequence_id", F.monotonically_increasing_id()),
        left="count_if(open)",
    )
    closed = packed.where("NOT open").select("sequence_id", "pieces", "ids")
    pool_id = F.pmod(
        F.xxhash64("sequence_id"), F.lit(stats["left"] // LEFTOVERS_PER_POOL + 1)
    )
    pools = packed.where("open").withColumn("pool", pool_id).groupBy("pool")
    return closed.union(pools.applyInArrow(merge_pool, closed.schema))


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece: (sequence_id, doc_id, start, length, doc_tokens, offset, ids)."""
    pieces = sequences.selectExpr("sequence_id", "inline(pieces)", "ids")
    return pieces.withColumn(
        "ids",
        F.expr(
            f"substring(ids, int(offset * {ID_BYTES} + 1), int(length * {ID_BYTES}))"
        ),
    )
