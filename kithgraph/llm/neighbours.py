"""Cosine nearest neighbour search over one-bit codes, with exact reranking of the candidates.

Query blocks and code blocks are paired into tiles and scanned twice. The first scan finds each query's
top candidates, whose exact scores set its threshold (`bar`). The second selects every entry whose upper
bound reaches a threshold. Only candidate vectors are fetched, once per query block that needs them.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.batches import make_arrow_udf, broadcast_model, lengths_to_offsets
from kithgraph.llm.frames import add_struct_fields, deduplicate_by_key
from kithgraph.llm.one_bit_codes import (
    CODE_SCHEMA,
    Codes,
    QueryLookupTable,
    Quantizer,
    to_scaled_matrix,
    l2_norms,
)
from kithgraph.plans.ordered import get_top_n_per_group
from kithgraph.plans.scratch import materialize, measure
from kithgraph.settings import SHUFFLE_PARTITIONS, Setting

# Approximate size in bits of the codes or vectors on each side of a tile.
# Each block is replicated once per block on the other side, so doubling the block size halves the shuffle.
BLOCK_BITS = Setting("spark.kithgraph.llm.blockBits", 64 << 20)
# Each task scans its codes in slices of this many bits.
SLICE_BITS = Setting("spark.kithgraph.llm.sliceBits", 512 << 10)
MAX_DISTINCT_DIMENSIONS = 16

_QUERY_BATCH_SIZE = 64
_DOT_PRODUCT_BATCH_SIZE = 1 << 17
_CANDIDATES_PER_RESULT = 4
# If more queries in a block select an entry, their ids are omitted and later recomputed from its code.
_MAX_QUERY_FANOUT = 64
_SCORED_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class IndexSegment:
    """A materialized table of `size` entries of equal dimension: (vec_id, embedding, code, scale, shift, error)."""

    entries: DataFrame
    size: int
    quantizer: Quantizer


VectorIndex = dict[int, IndexSegment]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    rows = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    valid_vectors = rows.filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x <> 0)"
    )
    return deduplicate_by_key(valid_vectors, "vec_id", "embedding")


def build_index(
    vectors: DataFrame, min_bits: int = 256, max_sample: int = 4096, seed: int = 0
) -> VectorIndex:
    """Index all valid (vec_id, embedding) rows. Only the centroid is fitted, on at most `max_sample` rows.

    Low-dimensional vectors are rotated into `min_bits` dimensions to tighten the error bounds. Each vector
    dimension gets its own segment; more than `MAX_DISTINCT_DIMENSIONS` raises ValueError. Rows are dropped
    if the id or vector is null, or the vector is zero or contains null or non-finite values. Rows sharing
    an id are deduplicated to the greatest vector. Other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    index = {}
    dimension_counts = (
        valid_vectors.groupBy(F.size("embedding"))
        .count()
        .take(MAX_DISTINCT_DIMENSIONS + 1)
    )
    if len(dimension_counts) > MAX_DISTINCT_DIMENSIONS:
        raise ValueError(
            f"vectors may have at most {MAX_DISTINCT_DIMENSIONS} different lengths"
        )
    for dimension, size in dimension_counts:
        segment_vectors = valid_vectors.filter(F.size("embedding") == dimension)
        oversampled = segment_vectors.filter(
            F.pmod(F.xxhash64("vec_id"), F.lit(size)) < 2 * max_sample + 64
        )
        sample = (
            oversampled.orderBy(F.xxhash64("vec_id"))
            .limit(max_sample)
            .toArrow()["embedding"]
            .combine_chunks()
        )
        quantizer = Quantizer.fit(sample, min_bits, seed)
        encode = make_arrow_udf(vectors.sparkSession, quantizer.encode, CODE_SCHEMA)
        index[dimension] = IndexSegment(
            materialize(add_struct_fields(segment_vectors, encode("embedding"))),
            size,
            quantizer,
        )
    return index


class _QueryBatch:
    """A batch of queries and the running top-k entries for each."""

    def __init__(self, queries: pa.RecordBatch, k: int):
        self.ids = queries["query_id"].to_numpy()
        self.bars = queries["bar"].to_numpy()
        self.vectors = to_scaled_matrix(queries["query"])
        self._best = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)

    def offer(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        eligible = (ids != self.ids[query_rows]) & (
            scores >= np.maximum(self.bars, self.scores[:, -1])[query_rows]
        )
        num_queries, k = self.scores.shape
        ids = np.append(self._best, ids[eligible])
        scores = np.append(self.scores, scores[eligible])
        all_query_rows = np.append(
            np.repeat(np.arange(num_queries), k), query_rows[eligible]
        )
        top_k = np.lexsort((ids, -scores, all_query_rows))[
            lengths_to_offsets(np.bincount(all_query_rows))[:-1, None] + np.arange(k)
        ]
        self._best, self.scores = ids[top_k], scores[top_k]

    def found(self) -> pa.RecordBatch:
        filled = np.nonzero(np.isfinite(self.scores))
        columns = self.ids[filled[0]], self._best[filled], self.scores[filled]
        return pa.record_batch(list(columns), ["query_id", "vec_id", "score"])


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


@dataclass(frozen=True)
class _TileSearch:
    """Search operations on one tile of (query_id, query, bar) queries and index entries, both sorted by id."""

    quantizer: Quantizer
    count: int
    caution: float
    slice_rows: int

    def guess(self, queries: pa.Table, entries: pa.Table) -> pa.Table:
        """Return each query's top candidates by estimated cosine similarity."""
        codes = Codes.of(entries)
        num_candidates = _CANDIDATES_PER_RESULT * self.count
        results = []
        for batch in (
            _QueryBatch(records, num_candidates)
            for records in queries.to_batches(_QUERY_BATCH_SIZE)
        ):
            lookup = QueryLookupTable(self.quantizer, batch.vectors)
            thresholds = np.float32(-np.inf)
            pending = []
            for slice_number, start in enumerate(
                range(0, len(entries), self.slice_rows), 1
            ):
                cosines = lookup.cosines(
                    codes.at(slice(start, start + self.slice_rows))
                )
                if slice_number == 1 and len(cosines) > num_candidates:
                    thresholds = np.nextafter(
                        np.sort(cosines.T)[:, -num_candidates - 1], thresholds
                    )
                rows, query_rows = _nonzero_indices(cosines > thresholds)
                pending.append(
                    (query_rows, codes.vec_id[start + rows], cosines[rows, query_rows])
                )
                # Thresholds rise more slowly over time, so merge pending candidates only when the slice count doubles.
                if slice_number.bit_count() == 1 or start + self.slice_rows >= len(
                    entries
                ):
                    batch.offer(*map(np.concatenate, zip(*pending)))
                    thresholds = np.float32(batch.scores[:, -1])
                    pending = []
            results.append(batch.found())
        return pa.Table.from_batches(results)

    def _contenders(
        self, batch: _QueryBatch, codes: Codes
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (entry rows, query rows) per slice for pairs whose upper bound reaches the query's threshold."""
        # The margin covers float32 rounding error in the estimates.
        lookup = QueryLookupTable(self.quantizer, batch.vectors)
        thresholds = np.float32(batch.bars - 1e-5)
        for start in range(0, len(codes.code), self.slice_rows):
            chunk = codes.at(slice(start, start + self.slice_rows))
            rows, query_rows = _nonzero_indices(
                lookup.cosines(chunk) + lookup.errors(chunk, self.caution) >= thresholds
            )
            yield start + rows, query_rows

    def pick(self, queries: pa.Table, entries: pa.Table) -> pa.Table:
        """Return (query_block, vec_id, askers) to rerank. `askers` lists query ids, or is null above the fan-out limit."""
        codes = Codes.of(entries)
        fanout = np.zeros(len(entries), int)
        pair_chunks = []
        for batch in (
            _QueryBatch(records, self.count)
            for records in queries.to_batches(_QUERY_BATCH_SIZE)
        ):
            for rows, matched_queries in self._contenders(batch, codes):
                np.add.at(fanout, rows, 1)
                pair_chunks.append(
                    np.array([rows, batch.ids[matched_queries]])[
                        :, fanout[rows] <= _MAX_QUERY_FANOUT
                    ]
                )
        pairs = np.concatenate(pair_chunks, axis=1)
        rows, matched_queries = pairs[:, fanout[pairs[0]] <= _MAX_QUERY_FANOUT]
        ids = codes.vec_id[fanout > 0]
        fanout = fanout[fanout > 0]
        offsets = pa.array(
            lengths_to_offsets(np.where(fanout > _MAX_QUERY_FANOUT, 0, fanout)),
            pa.int32(),
        )
        query_lists = pa.ListArray.from_arrays(
            offsets,
            matched_queries[np.argsort(rows)],
            mask=pa.array(fanout > _MAX_QUERY_FANOUT),
        )
        return pa.table(
            {
                "query_block": pa.repeat(queries["query_block"][0], len(ids)),
                "vec_id": ids,
                "askers": query_lists,
            }
        )

    def rerank(self, queries: pa.Table, entries: pa.Table) -> pa.Table:
        """Return each query's top entries among its fetched candidates, by exact cosine similarity."""
        codes = Codes.of(entries)
        vectors = to_scaled_matrix(entries["embedding"].combine_chunks())
        query_lists = entries["askers"].combine_chunks()
        order = np.argsort(query_lists.flatten().to_numpy())
        query_ids = query_lists.flatten().to_numpy()[order]
        candidate_rows = pc.list_parent_indices(query_lists).to_numpy()[order]
        high_fanout_rows = np.flatnonzero(query_lists.is_null())
        high_fanout_codes = codes.at(high_fanout_rows)
        norms = l2_norms(vectors)
        results = []

        def score_candidates(
            batch: _QueryBatch, rows: np.ndarray, query_rows: np.ndarray
        ) -> None:
            products = np.empty(len(rows))
            step = max(1, _DOT_PRODUCT_BATCH_SIZE // vectors.shape[1])
            for chunk in (
                slice(start, start + step) for start in range(0, len(rows), step)
            ):
                # Sum row by row so identical vectors get identical scores regardless of position.
                products[chunk] = (
                    vectors[rows[chunk]] * batch.vectors[query_rows[chunk]]
                ).sum(axis=1)
            batch.offer(
                query_rows,
                codes.vec_id[rows],
                products / (norms[rows] * l2_norms(batch.vectors)[query_rows]),
            )

        for batch in (
            _QueryBatch(records, self.count)
            for records in queries.to_batches(_QUERY_BATCH_SIZE)
        ):
            batch_slice = slice(
                np.searchsorted(query_ids, batch.ids[0]),
                np.searchsorted(query_ids, batch.ids[-1], "right"),
            )
            score_candidates(
                batch,
                candidate_rows[batch_slice],
                np.searchsorted(batch.ids, query_ids[batch_slice]),
            )
            for rows, query_rows in (
                self._contenders(batch, high_fanout_codes)
                if len(high_fanout_rows)
                else ()
            ):
                score_candidates(batch, high_fanout_rows[rows], query_rows)
            results.append(batch.found())
        return pa.Table.from_batches(results)


class _TileGrid:
    """Partition queries of equal dimension into blocks and cogroup each with a segment's entry blocks."""

    def __init__(
        self, segment: IndexSegment, num_queries: int, count: int, z_score: float
    ):
        spark, (dimensions, self._code_bits) = (
            segment.entries.sparkSession,
            segment.quantizer.rotation.shape,
        )
        self._shelf = segment
        self._vector_bits = 32 * dimensions
        self._tasks = SHUFFLE_PARTITIONS.get(spark)
        self._block_bits = BLOCK_BITS.get(spark)
        self._blocks = max(
            1, math.ceil(num_queries * self._vector_bits / self._block_bits)
        )
        self._slice_rows = max(1, SLICE_BITS.get(spark) // self._code_bits)
        self._search = broadcast_model(
            spark, _TileSearch(segment.quantizer, count, z_score, self._slice_rows)
        )
        self.query_block = f"pmod(hash(query_id), {self._blocks}) AS query_block"

    def _meet(
        self,
        queries: DataFrame,
        entries: DataFrame,
        num_entries: float,
        entry_bits: int,
        tile_fn: Callable,
        schema: str,
    ):
        """Apply `tile_fn` to each tile of queries and entries, assuming about `num_entries` per `query_block`."""
        # If there are too few entries to give every task a full block, use smaller blocks, down to one slice.
        min_blocks = min(
            math.ceil(self._tasks / self._blocks),
            math.ceil(num_entries / self._slice_rows),
        )
        num_entry_blocks = max(
            1, math.ceil(num_entries * entry_bits / self._block_bits), min_blocks
        )
        search = self._search
        tiled_queries = queries.selectExpr(
            "*",
            self.query_block,
            f"explode(sequence(0, {num_entry_blocks - 1})) AS entry_block",
        )
        tiled_entries = entries.selectExpr(
            "*", f"int(pmod(xxhash64(vec_id), {num_entry_blocks})) AS entry_block"
        )

        def process_tile(query_table: pa.Table, entry_table: pa.Table) -> pa.Table:
            if not len(query_table) or not len(entry_table):
                return pa.table({})
            return tile_fn(
                search.value,
                query_table.sort_by("query_id"),
                entry_table.sort_by("vec_id"),
            )

        # Tiles are compute-heavy for their size, so Spark must not coalesce the partitions.
        tile_keys = ["query_block", "entry_block"]
        tiled_queries, tiled_entries = (
            side.repartition(self._tasks, *tile_keys).groupBy(*tile_keys)
            for side in (tiled_queries, tiled_entries)
        )
        return tiled_queries.cogroup(tiled_entries).applyInArrow(process_tile, schema)

    def scan(self, queries: DataFrame, tile_fn: Callable, schema: str) -> DataFrame:
        """Compare every query with every code using `tile_fn`, without reading the entries' vectors."""
        all_query_blocks = f"explode(sequence(0, {self._blocks - 1})) AS query_block"
        codes = self._shelf.entries.selectExpr(*Codes._fields, all_query_blocks)
        return self._meet(
            queries, codes, self._shelf.size, self._code_bits, tile_fn, schema
        )

    def rerank(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Rerank (query_block, vec_id, askers) candidates into each query's top (query_id, vec_id, score) per tile."""
        candidates, stats = measure(candidates, size="count(*)")
        fetched = candidates.join(self._shelf.entries, "vec_id")
        num_entries = stats["size"] / self._blocks
        return self._meet(
            queries,
            fetched,
            num_entries,
            self._vector_bits,
            _TileSearch.rerank,
            _SCORED_SCHEMA,
        )


def _best(scored: DataFrame, count: int) -> DataFrame:
    return get_top_n_per_group(scored, "query_id", "score DESC, vec_id", count)


def _search_segment(
    segment: IndexSegment, queries: DataFrame, count: int, z_score: float
) -> DataFrame:
    queries, stats = measure(queries.toDF("query_id", "query"), size="count(*)")
    grid = _TileGrid(segment, stats["size"], count, z_score)
    unbounded_queries = queries.withColumn("bar", F.lit(-math.inf))
    top_estimates = _best(
        grid.scan(unbounded_queries, _TileSearch.guess, _SCORED_SCHEMA),
        _CANDIDATES_PER_RESULT * count,
    )
    initial_candidates = top_estimates.groupBy(F.expr(grid.query_block), "vec_id").agg(
        F.collect_list("query_id").alias("askers")
    )
    initial_top_k = materialize(
        _best(grid.rerank(unbounded_queries, initial_candidates), count)
    )

    thresholds = initial_top_k.filter(f"place = {count}").selectExpr(
        "query_id", "score AS bar"
    )
    bounded_queries = materialize(
        queries.join(thresholds, "query_id", "left").fillna(-math.inf, ["bar"])
    )
    candidates = grid.scan(
        bounded_queries,
        _TileSearch.pick,
        "query_block int, vec_id bigint, askers array<bigint>",
    )
    scored = (
        grid.rerank(bounded_queries, candidates)
        .union(initial_top_k.drop("place"))
        .dropDuplicates(["query_id", "vec_id"])
    )
    return _best(scored, count).selectExpr(
        "query_id", "int(place) AS rank", "vec_id", "score"
    )


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, count: int = 5, z_score: float = 3.0
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the `count` nearest entries to each (vec_id, embedding) query.

    Scores are exact cosine similarities, with ties broken by lowest id. An entry is pruned only if its
    estimate is more than `z_score` standard errors below the query's threshold. Each query is compared with
    entries of the same dimension, excluding its own id. Invalid queries (see `build_index`) and queries
    against an empty index return no rows.
    """
    if count < 1:
        raise ValueError("count must be positive")
    valid_queries = _filter_valid_vectors(queries)
    segment_results = [
        _search_segment(
            segment,
            valid_queries.filter(F.size("embedding") == dimension),
            count,
            z_score,
        )
        for dimension, segment in index.items()
    ]
    empty_result = valid_queries.limit(0).selectExpr(
        "vec_id AS query_id", "0 AS rank", "vec_id", "0D AS score"
    )
    return reduce(DataFrame.union, segment_results, empty_result)
