"""Approximate nearest-neighbour search by inner product, using multi-index hashing.

Every vector is assigned a learned binary code. Rows are hash-partitioned into shards and queries
into blocks by id, so duplicate vectors cause no skew. Each task handles one shard and one block: it
indexes the shard's codes by substring, retrieves every code within the Hamming radius of each
query, and reranks these candidates using the original embeddings. The radius is calibrated as the
smallest that reaches a target recall against brute-force results for a sample of queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.binary_codes import BITS, MultiIndex, Rotation
from shelfcast.llm.corpus import sample_by_hash
from shelfcast.sources.scratch import materialize

_MATCH_SCHEMA = "query_id long, vec_id long, score double, hamming int"


@dataclass(frozen=True)
class VectorIndex:
    """Index of all valid vectors, stored in ``rows`` as ``vec_id``, ``embedding`` and ``code``.

    Each task holds about ``shard_rows`` vectors and ``block_rows`` queries. Neither setting affects
    the results.
    """

    rows: DataFrame
    size: int
    rotation: Rotation
    shard_rows: int = 32_768
    block_rows: int = 8_192

    def search(
        self,
        queries: DataFrame,
        k: int,
        radius: int | None = None,
        recall: float = 0.96,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each valid query, excluding its own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id``, the inner product as ``score``, and
        the ``hamming`` distance. Ties are broken by the smaller id. If ``radius`` is omitted, it is
        calibrated for ``recall``. Queries with fewer than ``k`` matches are retried with a larger
        radius until they have ``k`` or the index is exhausted.
        """
        pending = materialize(filter_valid_vectors(queries))
        radius = (
            self.radius_for(pending, k, recall) if radius is None else min(radius, BITS)
        )
        results, step = None, 4
        while True:
            matches = materialize(_select_top_k(self._within(pending, k, radius), k))
            completed_ids = matches.filter(
                F.col("rank") == (k if radius < BITS else 1)
            ).select("query_id")
            pending = pending.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
            done = radius == BITS or pending.isEmpty()
            matches = (
                matches
                if done
                else matches.join(completed_ids, "query_id", "left_semi")
            )
            results = matches if results is None else results.unionByName(matches)
            if done:
                return results
            radius, step = min(radius + step, BITS), 4 * step

    def radius_for(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 256
    ) -> int:
        """Return the smallest radius that reaches ``recall`` on ``sample_size`` sampled queries."""
        ground_truth = self.brute_force(
            sample_by_hash(queries, sample_size, "vec_id"), k
        )
        distances = ground_truth.select("hamming").toArrow()["hamming"].to_numpy()
        return (
            int(np.quantile(distances, recall, method="higher"))
            if len(distances)
            else BITS
        )

    def brute_force(self, queries: DataFrame, k: int) -> DataFrame:
        """Find exact neighbours in one scan. ``queries`` must be valid and fit on the driver."""
        query_table = queries.select("vec_id", "embedding").toArrow()
        rotation = self.rotation

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _search_shard(
                    query_table, pa.table(batch), rotation, k, BITS
                ).to_batches()

        return _select_top_k(self.rows.mapInArrow(search_batches, _MATCH_SCHEMA), k)

    def _within(self, queries: DataFrame, k: int, radius: int) -> DataFrame:
        """Return the top ``k`` matches within ``radius`` for each query and shard."""
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        num_shards = max(math.ceil(self.size / self.shard_rows), 1)
        num_blocks = max(
            math.ceil(queries.count() / self.block_rows),
            math.ceil(parallelism / num_shards),
        )
        rotation = self.rotation

        def search_cell(query_table: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_shard(query_table, shard, rotation, k, radius)

        return (
            _assign_grid_cells(queries, ("block", num_blocks), ("shard", num_shards))
            .cogroup(
                _assign_grid_cells(
                    self.rows, ("shard", num_shards), ("block", num_blocks)
                )
            )
            .applyInArrow(search_cell, _MATCH_SCHEMA)
        )


def build_index(vectors: DataFrame, sample_rows: int = 10_000) -> VectorIndex:
    """Index all valid vectors, learning the binary codes from at most ``sample_rows`` of them."""
    valid_vectors = materialize(filter_valid_vectors(vectors))
    size, dim = valid_vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    sample = (
        sample_by_hash(valid_vectors, sample_rows, "vec_id").toArrow().sort_by("vec_id")
    )
    rotation = Rotation.learn(_to_embedding_matrix(sample, dim or 1))

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = rotation.row_codes(_to_embedding_matrix(pa.table(batch), dim))
            yield batch.append_column("code", pa.array(codes.view(np.int64)))

    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*valid_vectors.dtypes, ("code", "long")]
    )
    return VectorIndex(
        materialize(valid_vectors.mapInArrow(add_codes, schema)), size, rotation
    )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by id, returning only ``vec_id`` and ``embedding``.

    A row is invalid if its id is null, or if its vector is null, empty, all zeros, or contains a
    null or non-finite value. Duplicate ids keep the lexicographically smallest vector. Vectors may
    differ in length; missing components are treated as 0.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return (
        vectors.filter(F.col("vec_id").isNotNull() & is_finite)
        .filter(F.exists("embedding", lambda x: x != 0))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _assign_grid_cells(
    df: DataFrame, partition_axis: tuple[str, int], replica_axis: tuple[str, int]
):
    """Hash-partition ``df`` along one grid axis, replicate along the other, and group by cell."""
    (partition_col, num_partitions), (replica_col, num_replicas) = (
        partition_axis,
        replica_axis,
    )
    return (
        df.withColumn(
            partition_col,
            F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int"),
        )
        .withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        .repartition(min(2 * num_partitions * num_replicas, 1 << 17), "shard", "block")
        .groupBy("shard", "block")
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score", "hamming"
    )


def _search_shard(
    query_table: pa.Table, shard: pa.Table, rotation: Rotation, k: int, radius: int
) -> pa.Table:
    """Return each query's top ``k`` matches within ``radius`` from one shard."""
    shard = shard.sort_by("vec_id")
    dim = len(rotation.centre)
    ids = shard["vec_id"].to_numpy()
    codes = shard["code"].to_numpy().view(np.uint64)
    vectors = _to_embedding_matrix(shard, dim)
    queries = _to_embedding_matrix(query_table, dim)
    index = MultiIndex(codes)
    query_ids = query_table["vec_id"].to_numpy()
    query_codes = rotation.query_codes(queries)

    top_rows = np.full((len(query_table), k), -1)
    scores = np.zeros((len(query_table), k))
    for i, (query_id, query, code) in enumerate(zip(query_ids, queries, query_codes)):
        candidates = (
            index.within(code, radius) if radius < BITS else np.arange(len(ids))
        )
        candidates = candidates[ids[candidates] != query_id]
        products = np.einsum("ij,j->i", vectors[candidates], query)
        threshold = np.partition(products, -k)[-k] if len(candidates) > k else -np.inf
        top_k = np.flatnonzero(products >= threshold)
        top_k = top_k[np.argsort(-products[top_k], kind="stable")[:k]]
        top_rows[i, : len(top_k)], scores[i, : len(top_k)] = (
            candidates[top_k],
            products[top_k],
        )

    is_match = top_rows >= 0
    query = np.nonzero(is_match)[0]
    matched_rows = top_rows[is_match]
    return pa.table(
        {
            "query_id": query_ids[query],
            "vec_id": ids[matched_rows],
            "score": scores[is_match],
            "hamming": np.bitwise_count(
                codes[matched_rows] ^ query_codes[query]
            ).astype(np.int32),
        }
    )


def _to_embedding_matrix(table: pa.Table, dim: int) -> np.ndarray:
    """Convert the ``embedding`` column to a float64 matrix, zero-padded or truncated to ``dim``."""
    vectors = table["embedding"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dim]
