"""Approximate nearest neighbour search by inner product, over learned partitions (see ``router``).

Each vector is assigned to its most probable partition. A query probes several of its most probable partitions, and
all vectors in them are scored exactly.

Input tables have an integer id and a numeric array; other columns are ignored. A row is excluded if its id is null
or its vector is null, all zeros or has a null or non-finite component. Rows are deduplicated by id, keeping the
smallest vector. Short vectors are zero-padded.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    xxhash64,
)

from routeloom.core.sizing import get_shuffle_partitions
from routeloom.core.storage import Workspace
from routeloom.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    runs,
    batch_slices,
)
from routeloom.llm.router import Router, RouterTree, normalize_vectors

SAMPLE_ROWS = 2**15

_FEWEST_PARTS, _SAMPLE_ROWS_PER_PART = 32, 256
_COMPONENTS_PER_CELL = 2**22
_SCORES_AT_ONCE = 2**21
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double, probe int"


def select_valid_vectors(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return the ``id`` and ``vector`` of valid rows, deduplicated by id."""
    rows = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda component: F.abs(component) < float("inf"))
    valid_rows = rows.filter(
        col("id").isNotNull()
        & is_finite
        & exists("vector", lambda component: component != 0)
    )
    return valid_rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors as the rows of a zero-padded matrix with at least ``dimensions`` columns."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _sample_vectors(vectors: DataFrame, total_rows: int, sample_size: int) -> DataFrame:
    """Deterministically sample up to ``sample_size`` rows. Prefiltering by hash keeps the rows per task low."""
    sample_hash = xxhash64("id", lit(sample_size))
    return (
        vectors.filter(pmod(sample_hash, lit(max(total_rows, 1))) < 2 * sample_size)
        .orderBy(sample_hash)
        .limit(sample_size)
    )


def _to_router_inputs(vectors: pa.Array, router: Router | RouterTree) -> np.ndarray:
    return normalize_vectors(_to_matrix(vectors, router.dimensions))[
        :, : router.dimensions
    ]


def _assign_partitions(vectors: DataFrame, router: Router | RouterTree) -> DataFrame:
    """Add a ``part`` column with each vector's most probable partition."""

    def predict_partition(batch: pa.Array) -> pa.Array:
        return pa.array(router.best_part(_to_router_inputs(batch, router)), pa.int32())

    return vectors.withColumn("part", arrow_udf(predict_partition, "int")("vector"))


def _lookup_by_partition(values: np.ndarray) -> Column:
    """Look up ``values[part]`` for each row. A single string literal keeps planning fast with thousands of values."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")[col("part")]


def _train_router_tree(
    root: Router, vectors: DataFrame, total_rows: int, parts: int, sample_rows: int
) -> RouterTree:
    """Train a ``parts``-way router for each root partition, each in its own task on at most ``sample_rows`` rows."""
    sample_size = min(parts * _SAMPLE_ROWS_PER_PART, sample_rows)

    def fit_branch(rows: pa.Table) -> pa.Table:
        branch = Router.fit(
            _to_matrix(rows.sort_by("lot")["vector"][:sample_size], root.dimensions),
            parts,
        )
        return pa.table(
            {"part": rows["part"][:1], "layers": [pickle.dumps(branch.layers)]}
        )

    with Workspace(vectors.sparkSession, "vector-branches") as workspace:
        presampled = vectors.filter(
            pmod(xxhash64("id"), lit(max(total_rows, 1))) < 2 * sample_size * root.parts
        )
        assigned = workspace.save(
            _assign_partitions(presampled, root).withColumn(
                "lot", xxhash64("id", "part")
            )
        )
        # Downsample oversized partitions further before the shuffle.
        samples = assigned.filter(
            pmod(
                "lot", _lookup_by_partition(_count_partition_rows(assigned, root.parts))
            )
            < sample_size
        )
        fitted = dict(
            samples.groupBy("part")
            .applyInArrow(fit_branch, "part int, layers binary")
            .collect()
        )
    fallback_router = Router.fit(np.zeros((0, root.dimensions)), 1)
    branches = (
        Router(pickle.loads(fitted[part])) if part in fitted else fallback_router
        for part in range(root.parts)
    )
    return RouterTree(root, tuple(branches))


def _first_n_per_group(count: int, *keys: np.ndarray) -> np.ndarray:
    starts, sizes = runs(*keys)
    return concat_ranges(starts, np.minimum(sizes, count))


def _rerank(
    queries: pa.Table, candidates: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return the exact top ``k`` candidates for each query."""
    ids, vectors = candidates["id"].to_numpy(), _to_matrix(
        candidates["vector"], dimensions
    )
    # Among identical vectors only the smallest ids can rank. Keep k + 1, since one may be the query's own id.
    order = np.lexsort((ids, vectors @ np.sqrt(np.arange(2, dimensions + 2))))
    order = order[_first_n_per_group(k + 1, *vectors[order].T)]
    ids, vectors = ids[order], vectors[order]
    query_ids = queries["id"].to_numpy()
    query_vectors = _to_matrix(queries["vector"], dimensions)[:, :dimensions]

    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for batch in batch_slices(
        np.full(len(query_vectors) if len(ids) else 0, len(ids)), _SCORES_AT_ONCE
    ):
        # Matrix product rounding varies by position, so use it only to shortlist candidates, with an error margin.
        approx_scores = query_vectors[batch] @ vectors.T
        top_n = min(k + 1, len(ids))
        margin = (
            np.abs(query_vectors[batch])
            @ np.abs(vectors).max(axis=0)
            * 4
            * dimensions
            * np.finfo(float).eps
        )
        query_idx, row_idx = np.nonzero(
            ~(
                approx_scores
                < (np.partition(approx_scores, -top_n)[:, -top_n] - margin)[:, None]
            )
        )
        query_idx += batch.start
        not_self_match = query_ids[query_idx] != ids[row_idx]
        query_idx, row_idx = query_idx[not_self_match], row_idx[not_self_match]
        scores = sum(
            query_vectors[query_idx, axis] * vectors[row_idx, axis]
            for axis in range(dimensions)
        )
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top_k = order[_first_n_per_group(k, query_idx[order])]
        results.append((query_idx[top_k], row_idx[top_k], scores[top_k]))
    query_idx, row_idx, scores = map(np.concatenate, zip(*results))
    probes = queries["probe"].take(query_idx)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": ids[row_idx],
            "score": scores,
            "probe": probes,
        }
    )


@dataclass(frozen=True)
class PartitionIndex:
    """A vector index of materialized ``rows`` (``id``, ``vector``, ``part``), partition ``sizes`` and a ``router``.

    Each task holds at most roughly ``cell_rows`` indexed rows and the same number of queries.
    """

    router: Router | RouterTree
    rows: DataFrame
    sizes: np.ndarray
    cell_rows: int

    @staticmethod
    def build(
        vectors: DataFrame, parts: int | None = None, sample_rows: int = SAMPLE_ROWS
    ) -> "PartitionIndex":
        """Index the output of :func:`select_valid_vectors`, training each router on at most ``sample_rows`` rows.

        The default partition count grows with the square root of the row count. Above the limit one sample supports
        (128 by default), a root router selects among at most that many branch routers, each trained on its own sample.
        """
        workspace = Workspace(vectors.sparkSession, "vector-index")
        stats = array(F.count("*"), coalesce(F.max(size("vector")), lit(1)))
        vectors, (total_rows, dimensions) = workspace.save_measured(vectors, stats)
        parts = parts or max(math.isqrt(total_rows) // 4, _FEWEST_PARTS)
        max_fanout = max(sample_rows // _SAMPLE_ROWS_PER_PART, _FEWEST_PARTS)
        root_parts = (
            parts if parts <= max_fanout else min(math.isqrt(parts), max_fanout)
        )
        sample = _sample_vectors(
            vectors, total_rows, min(root_parts * _SAMPLE_ROWS_PER_PART, sample_rows)
        )
        router = Router.fit(
            _to_matrix(sample.toArrow()["vector"], dimensions), root_parts
        )
        if parts > max_fanout:
            router = _train_router_tree(
                router, vectors, total_rows, parts // router.parts, sample_rows
            )
        rows = workspace.save(_assign_partitions(vectors, router))
        workspace.keep_only(rows)
        return PartitionIndex(
            router,
            rows,
            _count_partition_rows(rows, router.parts),
            max(_COMPONENTS_PER_CELL // dimensions, 1),
        )

    def search(
        self, queries: DataFrame, k: int, probes: int | None = None
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours from its ``probes`` most probable partitions.

        ``queries`` is the output of :func:`select_valid_vectors`. More partitions are probed if the initial ones
        hold too few rows. If ``probes`` is omitted, all are probed, which is a brute-force search. The result has
        ``query_id``, a one-based ``rank``, ``vec_id``, the exact ``score`` and the one-based ``probe`` that found the
        match. Self-matches are excluded, and ties go to the smaller id. An empty index or query set gives no rows.
        """
        dimensions = self.router.dimensions
        routed = queries.select(
            "*", posexplode(self._parts_to_visit(k, probes)).alias("probe", "part")
        )
        routed = Workspace(queries.sparkSession, "vector-search").save(routed)
        # Split large partitions into shards and their queries into groups. Each task handles one shard-group pair.
        shards, groups = (
            self._pieces(sizes)
            for sizes in (self.sizes, _count_partition_rows(routed, self.router.parts))
        )

        def group_by_salted_key(df: DataFrame, **salt_cols: Column):
            for name, salt in salt_cols.items():
                df = df.withColumn(name, salt)
            return df.repartition(
                get_shuffle_partitions(df), "part", *salt_cols
            ).groupBy("part", *salt_cols)

        def assign_salt(count: Column) -> Column:
            return pmod(F.hash("id"), count)

        def explode_salts(count: Column) -> Column:
            return explode(sequence(lit(0), count - 1))

        grouped = group_by_salted_key(
            routed, shard=explode_salts(shards), group=assign_salt(groups)
        )
        grouped = grouped.cogroup(
            group_by_salted_key(
                self.rows, shard=assign_salt(shards), group=explode_salts(groups)
            )
        )
        matches = grouped.applyInArrow(
            lambda query_rows, rows: _rerank(query_rows, rows, dimensions, k),
            _SEARCH_RESULT_SCHEMA,
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        ranked = matches.select(
            "query_id",
            rank.alias("rank"),
            "vec_id",
            "score",
            (col("probe") + 1).alias("probe"),
        )
        return ranked.filter(col("rank") <= k)

    def recall_by_probes(
        self, queries: DataFrame, k: int, sample_queries: int = 256
    ) -> np.ndarray:
        """Estimate recall at 1, 2, ... probes by running a brute-force search on a bounded sample of the queries."""
        ground_truth = self.search(
            _sample_vectors(queries, queries.count(), sample_queries), k
        )
        hits = _count_partition_rows(
            ground_truth.select((col("probe") - 1).alias("part")), self.router.parts
        ).cumsum()
        return hits / hits[-1] if hits[-1] else np.ones(len(hits))

    def _parts_to_visit(self, k: int, probes: int | None) -> Column:
        router, sizes = self.router, self.sizes

        def select_partitions(vectors: pa.Array) -> pa.Array:
            ranking = np.argsort(
                -router.probabilities(_to_router_inputs(vectors, router)),
                axis=1,
                kind="stable",
            )
            rows_before = sizes[ranking].cumsum(axis=1) - sizes[ranking]
            probe_mask = (np.arange(router.parts) < (probes or router.parts)) | (
                rows_before <= k
            )
            return to_list_array(
                ranking[probe_mask].astype(np.int32),
                lengths_to_offsets(probe_mask.sum(axis=1)),
            )

        def route(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for chunk in batch_slices(
                    np.full(len(batch), router.parts), _SCORES_AT_ONCE
                ):
                    yield select_partitions(batch[chunk])

        return arrow_udf(route, "array<int>")("vector")

    def _pieces(self, sizes: np.ndarray) -> Column:
        return _lookup_by_partition(
            np.maximum(np.ceil(sizes / self.cell_rows), 1).astype(int)
        ).cast("int")


def _count_partition_rows(rows: DataFrame, parts: int) -> np.ndarray:
    counts = dict(rows.groupBy("part").count().collect())
    return np.array([counts.get(part, 0) for part in range(parts)])


def find_nearest_neighbours(
    df: DataFrame,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.95,
    parts: int | None = None,
    sample_rows: int = SAMPLE_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Index ``df`` and search it with the fewest probes that reach ``target_recall``, measured against brute force.

    See :meth:`PartitionIndex.search` for the output schema, the module docstring for invalid and duplicate rows, and
    :meth:`PartitionIndex.build` for ``parts`` and ``sample_rows``, which limits the in-memory training sample.
    """
    index = PartitionIndex.build(
        select_valid_vectors(df, id_col, vector_col), parts, sample_rows
    )
    queries = Workspace(df.sparkSession, "vector-queries").save(
        select_valid_vectors(queries, id_col, vector_col)
    )
    probes = int(np.searchsorted(index.recall_by_probes(queries, k), target_recall)) + 1
    return index.search(queries, k, probes)
