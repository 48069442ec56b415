"""Nearest vectors by locality-sensitive hashing with several probes per table.

Every table rounds random projections of the unit vectors to a grid; near
vectors tend to share its cells.  A query also visits the neighbouring cells,
in the order in which they are likely to hold near vectors, which depends on
how close its projections lie to the cell's borders.  All vectors found in the
visited cells are compared exactly.

How many tables, projections and probes it takes depends on the vectors.  The
nearest vectors of a sample of queries are therefore searched exactly first,
and the cheapest grid is used that finds enough of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, product
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from servq.llm.tables import saved
from servq.llm.text_hashing import mixed
from servq.llm.vectors import finite, of_common_length

CELL_WIDTH = 1.0
TABLES = (2, 4, 8, 16)
#: A cell is visited with at most so many neighbours.
MOST_CELLS = 256
#: Queries with known nearest vectors on which grids are tried, and the share of these that a grid has to find.
SAMPLE_QUERIES = 256
SAMPLE_VECTORS = 1000
RECALL = 0.95
#: Placing a vector or query in a cell costs as much as so many comparisons.
PLACING = 300
#: More projections than this would leave fewer than so many vectors in a cell.
CELL_VECTORS = 50
_BITS_PER_PROJECTION = 2.0  # entropy of a standard normal variable rounded to the cell width
#: Cells are searched in blocks of at most so many vectors and queries, to bound a task's memory.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048


class Grid:
    """The random projections of all tables; the same seed and sizes give the same cells."""

    def __init__(self, dimensions: int, projections: int, tables: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.projections, self.tables = projections, tables
        self.directions = rng.standard_normal((tables * projections, dimensions)).T
        self.shifts = rng.uniform(0, CELL_WIDTH, tables * projections)
        ways = lambda changes: sum(comb(projections, i) * 2**i for i in range(changes + 1))
        most = max(c for c in range(1, projections + 1) if c == 1 or ways(c) <= MOST_CELLS)
        moves = [()] + [
            tuple(zip(where, steps)) for n in range(1, most + 1)
            for where in combinations(range(projections), n) for steps in product((-1, 1), repeat=n)
        ]
        self.moves = np.zeros((len(moves), projections), np.int64)
        for row, move in enumerate(moves):
            for i, s in move:
                self.moves[row, i] = s

    def _keys(self, cells: np.ndarray) -> np.ndarray:
        """A 64-bit key for cells (..., table, ..., projection); tables are the second axis."""
        shape = [1, self.tables] + [1] * (cells.ndim - 3)
        keys = np.broadcast_to(mixed(np.arange(self.tables, dtype=np.uint64)).reshape(shape), cells.shape[:-1])
        for i in range(self.projections):
            keys = mixed(keys + cells[..., i].astype(np.uint64))
        return keys.view(np.int64)

    def keys(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """Keys (vector, table, probe) of each vector's own cell in every table, and of the ``probes`` likeliest next ones."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        at = ((unit @ self.directions + self.shifts) / CELL_WIDTH).reshape(len(vectors), self.tables, self.projections)
        cell = np.floor(at)
        if not probes:
            return self._keys(cell.astype(np.int64))[:, :, None]
        below = at - cell
        cost = (below**2) @ (self.moves == -1).T + ((1 - below) ** 2) @ (self.moves == 1).T
        best = np.argsort(cost, axis=2, kind="stable")[:, :, : probes + 1]
        return self._keys(cell.astype(np.int64)[:, :, None, :] + self.moves[best])


@dataclass(frozen=True)
class Plan:
    """A grid's sizes, the recall on the sample, and how often a query meets a vector of the table."""

    projections: int
    tables: int
    probes: int
    recall: float
    met: float


def cheapest_plan(queries: np.ndarray, nearest: np.ndarray, others: np.ndarray, n_vectors: int, n_queries: int) -> Plan:
    """The plan with the least work that finds ``RECALL`` of the pairs (queries[i], nearest[i]).

    ``others`` is a sample of all vectors, which tells how many a query meets.
    Where no grid finds enough, the one that finds most is taken.
    """
    def visits(asked: np.ndarray, there: np.ndarray) -> np.ndarray:
        """(pair, table): at which probe the query's cells include the vector's, or a number beyond all."""
        hits = asked == there
        return np.where(hits.any(2), hits.argmax(2), MOST_CELLS + 1)

    plans = []
    asked = slice(0, None, max(1, len(queries) // 64))
    most = max(1, int(np.log2(max(2, n_vectors / CELL_VECTORS)) / _BITS_PER_PROJECTION))
    for projections in range(1, most + 1):
        grid = Grid(queries.shape[1], projections, max(TABLES))
        cells = grid.keys(queries, MOST_CELLS)
        near = visits(cells, grid.keys(nearest, 0))
        own = grid.keys(others, 0)
        far = np.stack([visits(c[None], own) for c in cells[asked]])
        for tables in TABLES:
            found_at = np.sort(near[:, :tables].min(1))
            probes = int(min(found_at[int(np.ceil(RECALL * len(found_at))) - 1], cells.shape[2] - 1))
            met = float((far[:, :, :tables] <= probes).sum(2).mean())
            plans.append(Plan(projections, tables, probes, float((found_at <= probes).mean()), met))
    work = lambda p: p.met * n_queries * n_vectors + PLACING * p.tables * (n_vectors + n_queries * (p.probes + 1))
    return min(plans, key=lambda p: (-min(p.recall, RECALL), work(p)))


def _usable(vector: Column) -> Column:
    return finite(vector) & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))


def _cells(vectors: DataFrame, grid: Grid, probes: int) -> DataFrame:
    @F.pandas_udf(T.ArrayType(T.LongType()))
    def keys(batch: pd.Series) -> pd.Series:
        parts = [batch.iloc[i : i + 1000] for i in range(0, len(batch), 1000)]
        found = [grid.keys(np.stack(p.to_list()).astype(float), probes).reshape(len(p), -1) for p in parts]
        return pd.Series([k for keys in found for k in keys], batch.index, dtype=object)

    return vectors.withColumn("cell", F.explode(F.array_distinct(keys("vector"))))


def _search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of every query (query_id, vector, cell) among the vectors (ids, vector, cell) of its cells.

    Full cells are cut into blocks of vectors and of queries, and each block
    of the one meets each of the other, so no task gets more than one of each.
    """
    blocks = lambda df, most: df.groupBy("cell").agg(F.ceil(F.count("*") / most).cast("int").alias("n"))
    sizes = blocks(vectors, BLOCK_VECTORS).withColumnRenamed("n", "vector_blocks").join(
        blocks(queries, BLOCK_QUERIES).withColumnRenamed("n", "query_blocks"), "cell"
    )
    own = lambda name, n: F.pmod(F.xxhash64(name), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    no_ids, no_query = F.lit(None).cast("array<bigint>"), F.lit(None).cast("bigint")
    placed_vectors = vectors.join(sizes, "cell").select(
        "cell", own("ids", "vector_blocks").alias("v"), every("query_blocks").alias("q"), no_query.alias("query_id"), "ids", "vector"
    )
    placed_queries = queries.join(sizes, "cell").select(
        "cell", every("vector_blocks").alias("v"), own("query_id", "query_blocks").alias("q"), "query_id", no_ids.alias("ids"), "vector"
    )

    def nearest(block: pa.Table) -> pa.Table:
        is_query = block["query_id"].is_valid().to_numpy()
        matrix = np.stack(block["vector"].to_numpy()).astype(float)
        norms = np.sqrt((matrix * matrix).sum(1))
        asked, there = np.flatnonzero(is_query), np.flatnonzero(~is_query)
        query_ids, ids = block["query_id"].to_numpy(), block["ids"].to_pylist()
        found: list[tuple[int, int, float]] = []
        if len(there):
            kth = max(0, len(there) - k - 1)
            for part in np.array_split(asked, 1 + len(asked) * len(there) // 4_000_000):
                near = (matrix[part] @ matrix[there].T) / norms[part, None] / norms[there]
                # The product may round differently from block to block, so the last digits are settled below.
                least = np.partition(near, kth, axis=1)[:, kth] - 1e-9
                for row, query in enumerate(part):
                    close = there[near[row] >= least[row]]
                    scores = (matrix[close] * matrix[query]).sum(1) / (norms[close] * norms[query])
                    named = [(-s, i) for s, c in zip(scores, close) for i in ids[c] if i != query_ids[query]]
                    found += [(query_ids[query], i, -s) for s, i in sorted(named)[:k]]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({
            "query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
            "score": pa.array(columns[2], pa.float64()),
        })

    return placed_vectors.union(placed_queries).groupBy("cell", "v", "q").applyInArrow(
        nearest, "query_id long, vec_id long, score double"
    )


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _measured_plan(rows: DataFrame, vectors: DataFrame, queries: DataFrame, n: int, n_queries: int, k: int) -> Plan:
    """The cheapest plan for a sample of the queries, whose nearest vectors are searched exactly."""
    sample = saved(queries.orderBy(F.xxhash64("query_id"), "query_id").limit(SAMPLE_QUERIES), "sample-queries")
    exact = _ranked(_search(_in_one_cell(vectors), _in_one_cell(sample), k), k).select("query_id", "vec_id")
    pairs = rows.join(F.broadcast(exact), "vec_id").join(sample.withColumnRenamed("vector", "asked"), "query_id")
    found = pairs.select("query_id", "vec_id", "asked", "vector").distinct().orderBy("query_id", "vec_id").collect()
    others = vectors.orderBy(F.xxhash64("ids")).limit(SAMPLE_VECTORS).collect()
    matrix = lambda values: np.array(list(values), float)
    return cheapest_plan(
        matrix(r["asked"] for r in found), matrix(r["vector"] for r in found), matrix(r["vector"] for r in others), n, n_queries
    )


def _in_one_cell(df: DataFrame) -> DataFrame:
    return df.withColumn("cell", F.lit(0).cast("long"))


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``embeddings`` (vec_id, embedding) nearest to each row for which ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double
    precision; ties go to the smaller vec_id.  Rows without an id and vectors
    that are null, zero, hold null or non-finite components or have another
    length than most take no part.  Of equal vectors only the ``k + 1`` with
    the smallest ids can be among a query's nearest, so the others are not
    searched.  A query whose cells hold fewer than ``k`` others is compared
    with all vectors, in blocks.  Other columns are not used.
    """
    rows = embeddings.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), is_query.alias("asks")
    )
    rows, dimensions = of_common_length(rows)
    first = Window.partitionBy("vector").orderBy("vec_id")
    vectors = saved(
        rows.select("vec_id", "vector").distinct()
        .withColumn("_turn", F.row_number().over(first)).where(F.col("_turn") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")),
        "vectors",
    )
    queries = saved(rows.where("asks").groupBy(F.col("vec_id").alias("query_id")).agg(F.first("vector").alias("vector")), "queries")
    n, n_queries = vectors.agg(F.sum(F.size("ids"))).first()[0] or 0, queries.count()
    if n < 2 or not n_queries:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    plan = _measured_plan(rows, vectors, queries, n, n_queries, k)
    grid = Grid(dimensions, plan.projections, plan.tables)
    near = saved(_ranked(_search(_cells(vectors, grid, 0), _cells(queries, grid, plan.probes), k), k), "nearest")
    few = queries.join(near.where(F.col("rank") == k).select("query_id"), "query_id", "left_anti")
    rest = _ranked(_search(_in_one_cell(vectors), _in_one_cell(few), k), k)
    done = near.join(near.where(F.col("rank") == k).select("query_id"), "query_id", "left_semi")
    return done.unionByName(rest).select("query_id", "rank", "vec_id", "score")
