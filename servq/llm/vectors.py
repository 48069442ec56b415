"""Which vectors of a table can be used, and sums over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Task results are added up in so many groups before the driver adds the rest.
_GROUPS = 32


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are numbers."""
    number = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(F.forall(vector, number), F.lit(False)) & (F.size(vector) > 0)


def of_common_length(vectors: DataFrame, column: str = "vector") -> tuple[DataFrame, int]:
    """The rows whose vector has the length that most have (of two such the longer), and that length; 0 for no rows."""
    sizes = vectors.groupBy(F.size(column).alias("size")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return (vectors.where(F.size(column) == most["size"]), most["size"]) if most else (vectors, 0)


def totals(vectors: DataFrame, dimensions: int, column: str = "vector") -> tuple[int, list]:
    """Number of vectors and the sum of each component, exact for integers."""
    n, *sums = vectors.agg(F.count("*"), *[F.sum(F.get(column, F.lit(i))) for i in range(dimensions)]).first()
    return n, sums


def covariance(vectors: DataFrame, mean: np.ndarray, n: int, column: str = "vector") -> np.ndarray:
    """Covariance matrix with divisor ``n``; the vectors are centred at ``mean`` before they are multiplied.

    Tasks send one matrix each; these are added up in groups first, so the
    driver gets a fixed number of them.
    """
    d = len(mean)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d))
        for batch in batches:
            centred = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, d).astype(float) - mean
            total += centred.T @ centred
        yield pa.record_batch({"bucket": pa.array([TaskContext.get().partitionId() % _GROUPS], pa.int32()), "sums": [total.tobytes()]})

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(m) for m in group["sums"].to_pylist())
        return pa.table({"sums": [total.tobytes()]})

    parts = vectors.select(column).mapInArrow(products, "bucket int, sums binary").groupBy("bucket").applyInArrow(add, "sums binary")
    return sum((np.frombuffer(r["sums"]).reshape(d, d) for r in parts.collect()), np.zeros((d, d))) / n
