"""Exact top-k inner product search with block-max pruning (Mallia, Suel and Tonellotto, SIGIR 2024).

The index splits the id range into small blocks. Each block stores a forward index of its vectors and the min/max of
every term (dimension), which give an upper bound on its scores. A query scans blocks in descending order of bound and
stops at the first that cannot beat its k-th hit. Pruning works best when adjacent ids have similar vectors; when they
do not, the index can reorder its rows first.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.tasks import list_array, ship_library
from almoner.operators.ranking import top_k
from almoner.sources.scratch import materialize

_BLOCK_SCHEMA = "ids array<long>, forward array<array<long>>, maxima array<long>, minima array<long>"
_SHARD_QUERY_SCHEMA = "vec_id long, vector array<long>, floor long, shard int"
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_NO_SCORE = np.iinfo(np.int64).min
_DIRECTORY_TERMS = 1 << 21
_SHARD_QUERY_BATCH_SIZE = 1 << 15
# Queries in a batch advance in lockstep. The number of blocks per step doubles up to this limit.
_MAX_STRIDE = 64


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id, vector``, quantizing each component of ``embedding`` to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    vector = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    return embeddings.filter(F.isnotnull("vec_id") & is_finite).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def build_index(
    vectors: DataFrame,
    block_size: int = 32,
    shard_size: int = 32_768,
    reorder: bool = False,
) -> DataFrame:
    """Index ``vec_id, vector`` rows, returning one row per block in shards of up to roughly ``shard_size`` vectors.

    With ``reorder``, each shard co-locates similar vectors before it is split into blocks. This tightens the bounds
    for clustered vectors whose ids are uncorrelated with their values, and never changes search results.
    """
    spark = vectors.sparkSession
    ship_library(spark)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _reorder_shard(batches, block_size) if reorder else batches:
            matrix, starts = _to_padded_matrix(batch["vector"]), np.arange(
                0, len(batch), block_size
            )
            sizes, widths = np.diff(starts, append=len(batch)), [matrix.shape[1]] * len(
                starts
            )
            contents = (list_array(batch[name], sizes) for name in ("vec_id", "vector"))
            extrema = (
                list_array(ufunc.reduceat(matrix, starts).ravel(), widths)
                for ufunc in (np.maximum, np.minimum)
            )
            yield pa.record_batch(
                [*contents, *extrema], ["ids", "forward", "maxima", "minima"]
            )

    n_shards = max(
        spark.sparkContext.defaultParallelism, ceil(vectors.count() / shard_size)
    )
    # Break ties on the input partition id so that a heavily duplicated id is still split across shards.
    sharded = vectors.select("vec_id", "vector", F.spark_partition_id().alias("origin"))
    sharded = sharded.repartitionByRange(
        n_shards, "vec_id", "origin"
    ).sortWithinPartitions("vec_id")
    return materialize(
        sharded.mapInArrow(build_blocks, _BLOCK_SCHEMA).withColumn(
            "shard", F.spark_partition_id()
        )
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, batch_size: int = 1024
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the k highest inner products of each ``vec_id, vector`` query.

    Rows with the query's own id are excluded; all other indexed rows are candidates, including duplicates. Ties go to
    the smaller id, and a query with fewer than k candidates returns them all. Shorter vectors are zero-padded.
    Queries are deduplicated by id, keeping the smallest vector. A score that overflows 64 bits raises an error.
    Other columns are ignored. The result is empty if either input is empty.

    Each query first searches the shard with the highest upper bound. Its k-th score there becomes the threshold for a
    second pass, which skips shards whose bound is lower. A task holds one shard in memory and streams queries in
    batches of ``batch_size``, so the index is shuffled twice regardless of the number of queries.
    """
    spark = index.sparkSession
    ship_library(spark)
    directory = spark.sparkContext.broadcast(ShardDirectory.of(index))
    queries = materialize(
        queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )

    def run_pass(pass_queries: DataFrame, is_first: bool) -> DataFrame:
        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                routed
                for batch in batches
                for routed in directory.value.visits(batch, is_first)
            )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _search_shards(batches, k, batch_size)

        shard_queries = pass_queries.select("vec_id", "vector", "floor").mapInArrow(
            route_queries, _SHARD_QUERY_SCHEMA
        )
        combined = index.unionByName(shard_queries, allowMissingColumns=True)
        n_partitions = min(
            directory.value.n_shards or 1,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        blocks_first = combined.repartition(n_partitions, "shard").sortWithinPartitions(
            "shard", F.isnull("ids")
        )
        return blocks_first.mapInArrow(
            search_partition, "query_id long, vec_id long, score long"
        )

    first_hits = materialize(
        run_pass(queries.withColumn("floor", F.lit(None).cast("long")), is_first=True)
    )
    kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
    min_scores = first_hits.groupBy(F.col("query_id").alias("vec_id")).agg(kth_score)
    all_hits = first_hits.union(
        run_pass(queries.join(min_scores, "vec_id", "left"), is_first=False)
    )
    return top_k(all_hits, k, [F.desc("score"), "vec_id"], per=["query_id"])


@dataclass(frozen=True)
class ShardDirectory:
    """Per-shard min/max statistics for every term. If they exceed 32 MB, ``span`` adjacent shards share a row."""

    n_shards: int
    span: int
    maxima: np.ndarray
    minima: np.ndarray

    @classmethod
    def of(cls, index: DataFrame) -> "ShardDirectory":
        last_shard, width = index.agg(F.max("shard"), F.max(F.size("maxima"))).first()
        n_shards = 0 if last_shard is None else last_shard + 1
        width = width or 1
        span = max(1, ceil(n_shards * width / _DIRECTORY_TERMS))
        terms = index.selectExpr(
            "*",
            f"shard DIV {span} AS row",
            f"explode(sequence(0, {width - 1})) AS term",
        )
        agg_exprs = (
            F.expr(f"{func}(coalesce(get({func}ima, term), 0))")
            for func in ("max", "min")
        )
        row, term, *stats = (
            column.to_numpy()
            for column in terms.groupBy("row", "term").agg(*agg_exprs).toArrow()
        )
        extrema = np.zeros((2, ceil(n_shards / span), width))
        extrema[:, row, term] = stats
        return cls(n_shards, span, *extrema)

    def visits(
        self, queries: pa.RecordBatch, is_first: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per query and ``shard`` to search.

        The first pass selects the shard with the highest bound. The second selects all other shards whose bound is
        at least the query's minimum score, ``floor``.
        """
        step = max(1, _SHARD_QUERY_BATCH_SIZE // max(self.n_shards, 1))
        for start in range(0, len(queries) if self.n_shards else 0, step):
            batch = queries[start : start + step]
            bounds = np.array(
                [
                    self._bounds(vector)
                    for vector in _to_padded_matrix(
                        batch["vector"], self.maxima.shape[1]
                    )
                ]
            )
            is_best = np.arange(self.n_shards) == bounds.argmax(axis=1)[:, None]
            min_scores = batch["floor"].fill_null(_NO_SCORE).to_numpy()[:, None]
            query_idx, shard_idx = (
                is_best if is_first else ~is_best & (bounds >= min_scores)
            ).nonzero()
            yield batch.take(query_idx).append_column(
                "shard", pa.array(shard_idx, pa.int32())
            )

    def _bounds(self, vector: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score in each shard, padded to cover rounding error.

        The summation does not depend on batching, so both passes agree on the best shard.
        """
        terms = np.where(vector > 0, self.maxima, self.minima) * vector
        return np.repeat((terms + 1e-9 * np.abs(terms)).sum(axis=1), self.span)[
            : self.n_shards
        ]


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top-k hits per query and shard. Input must be sorted by shard, with blocks before queries."""

    def split_by_shard() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            shards, starts, lengths = np.unique(
                batch["shard"], return_index=True, return_counts=True
            )
            yield from zip(shards, map(batch.slice, starts, lengths))

    for _, shard_slices in groupby(split_by_shard(), itemgetter(0)):
        blocks = []
        for _, rows in shard_slices:
            n_blocks = len(rows) - rows["ids"].null_count
            blocks += [rows[:n_blocks]] if n_blocks else []
            for start in range(n_blocks, len(rows) if blocks else 0, batch_size):
                queries = rows[start : start + batch_size]
                vectors = _to_padded_matrix(queries["vector"])
                min_scores = queries["floor"].fill_null(_NO_SCORE + 1).to_numpy()
                shard = Shard.of(pa.Table.from_batches(blocks), vectors)
                yield from shard.top_k(
                    queries["vec_id"].to_numpy(), vectors, k, min_scores
                )[0].to_batches()


@dataclass(frozen=True)
class Shard:
    """In-memory blocks sorted by first id. Block b is rows ``offsets[b]:offsets[b + 1]`` of ``ids`` and ``forward``."""

    ids: np.ndarray
    offsets: np.ndarray
    forward: np.ndarray
    maxima: np.ndarray
    minima: np.ndarray

    @classmethod
    def of(cls, blocks: pa.Table, queries: np.ndarray) -> "Shard":
        """Unpack blocks to the query width, using the fastest dtype that keeps scores exact."""
        blocks = blocks.take(pc.sort_indices(pc.list_element(blocks["ids"], 0)))
        ids, forward, *extrema = (
            blocks[name].combine_chunks()
            for name in ("ids", "forward", "maxima", "minima")
        )
        matrices = [
            _to_padded_matrix(lists, queries.shape[1])
            for lists in (forward.flatten(), *extrema)
        ]
        max_abs_terms = np.abs(np.vstack(matrices[1:]), dtype=float).max(axis=0)
        max_abs_score = (np.abs(queries, dtype=float) @ max_abs_terms).max()
        for exact_limit, dtype in (
            (2**24, np.float32),
            (2**52, np.float64),
            (2**63, np.int64),
        ):
            if max_abs_score < exact_limit:
                return cls(
                    ids.flatten().to_numpy(),
                    ids.offsets.to_numpy(),
                    *(m.astype(dtype) for m in matrices),
                )
        raise OverflowError(
            "Inner products may not fit 64 bits; quantize with a smaller scale."
        )

    def top_k(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | int = _NO_SCORE + 1,
    ) -> tuple[pa.Table, int]:
        """Return each query's top-k hits at or above its minimum score, and the total number of blocks scored."""
        queries = queries.astype(self.forward.dtype)
        bounds = (
            queries.clip(min=0) @ self.maxima.T + queries.clip(max=0) @ self.minima.T
        ).astype(np.int64)
        scan_order = np.argsort(-bounds, axis=1, kind="stable")
        sentinels = np.full((len(queries), k), np.reshape(min_scores, (-1, 1)) - 1)
        top_hits = _TopKHits(sentinels, np.full(sentinels.shape, _NO_SCORE))
        active = np.arange(len(queries))
        n_visited = 0
        stride = 1
        n_scored = 0
        while len(active) and n_visited < bounds.shape[1]:
            next_blocks = scan_order[active, n_visited : n_visited + stride]
            is_candidate = top_hits.beaten_by(
                active,
                bounds[active[:, None], next_blocks],
                self.ids[self.offsets[next_blocks]],
            )
            hits = []
            for block, query_idx in _group_by_key(
                next_blocks[is_candidate], active[is_candidate.nonzero()[0]]
            ):
                rows = slice(self.offsets[block], self.offsets[block + 1])
                ids = self.ids[rows]
                scores = (queries[query_idx] @ self.forward[rows].T).astype(np.int64)
                hit_queries, hit_rows = top_hits.beaten_by(
                    query_idx, scores, ids
                ).nonzero()
                hits.append(
                    (
                        query_idx[hit_queries],
                        scores[hit_queries, hit_rows],
                        ids[hit_rows],
                    )
                )
            if hits:
                query_idx, scores, ids = map(np.concatenate, zip(*hits))
                not_self = ids != query_ids[query_idx]
                top_hits.admit(query_idx[not_self], scores[not_self], ids[not_self])
            n_scored += int(is_candidate.sum())
            active = active[is_candidate[:, -1]]
            n_visited = n_visited + stride
            stride = min(2 * stride, _MAX_STRIDE)
        is_hit = top_hits.scores > sentinels
        return (
            pa.table(
                [
                    query_ids[is_hit.nonzero()[0]],
                    top_hits.ids[is_hit],
                    top_hits.scores[is_hit],
                ],
                _HIT_SCHEMA.names,
            ),
            n_scored,
        )


@dataclass
class _TopKHits:
    """The running top-k hits for each query, sorted best first."""

    scores: np.ndarray
    ids: np.ndarray

    def beaten_by(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask, with one row per query, of the candidates that outrank the query's k-th hit."""
        kth_score = self.scores[query_idx, -1:]
        kth_id = self.ids[query_idx, -1:]
        return (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))

    def admit(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        n, k = self.scores.shape
        query_idx = np.concatenate([np.repeat(np.arange(n), k), query_idx])
        scores = np.append(self.scores, scores)
        ids = np.append(self.ids, ids)
        order = np.lexsort((ids, ~scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], np.arange(n))[:, None] + np.arange(k)
        ]
        self.scores, self.ids = scores[top_idx], ids[top_idx]


def _reorder_shard(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    """Recursively bisect a shard into blocks on the highest-variance term. Rows within a block stay in id order."""

    def bisect(rows: np.ndarray) -> np.ndarray:
        if len(rows) <= block_size:
            return np.sort(rows)
        terms = matrix[rows]
        rows = rows[np.argsort(terms[:, terms.var(axis=0).argmax()], kind="stable")]
        middle = ceil(len(rows) / (2 * block_size)) * block_size
        return np.concatenate([bisect(rows[:middle]), bisect(rows[middle:])])

    if batches := list(batches):
        shard = pa.concat_batches(batches)
        matrix = _to_padded_matrix(shard["vector"])
        yield shard.take(bisect(np.arange(len(shard))))


def _group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(values[order], starts[1:]))


def _to_padded_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Return a zero-padded matrix with one row per vector.

    Components beyond ``width`` are truncated, since they would only be multiplied by zero.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(initial=1), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]
