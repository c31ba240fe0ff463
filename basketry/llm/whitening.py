"""Whitening of embeddings: uncorrelated components of unit variance, by covariance.

The centred vectors form a distributed block matrix.  Its transpose times itself
gives the covariance, small enough to be solved on the driver, and the vectors
times the whitening matrix give the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.frames import numbered, stored

#: Vectors in a block, and the most dimensions that a vector may have.
BLOCK_ROWS = 1024
BLOCK_COLUMNS = 4096
#: Blocks that one task adds up in a product that runs over all vectors.
BLOCKS_PER_TASK = 64

WHITENED = "place long, whitened array<double>"


def on_grid(vector: Column, steps: int, origin: int) -> Column:
    """Entries as whole numbers ``floor(steps * entry) + origin``; null and infinite ones, and NaN, become null."""

    def step(entry: Column) -> Column:
        value = entry.cast("double")
        finite = ~F.isnan(value) & (F.abs(value) != float("inf"))
        return F.when(finite, F.floor(value * steps) + origin)

    return F.transform(vector, step)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix, added up by as many tasks as the matrix has need of."""
    splits = 1 + matrix.numRowBlocks // BLOCKS_PER_TASK
    left, right = matrix.transpose()._java_matrix_wrapper, matrix._java_matrix_wrapper
    product = left.call("multiply", right._java_model, splits)
    return BlockMatrix(product, BLOCK_COLUMNS, BLOCK_COLUMNS).toLocalMatrix().toArray()


def _rows_of(blocks: DataFrame) -> DataFrame:
    """``(place, whitened)`` from blocks stored as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, width, values in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                flat = np.frombuffer(values)
                rows = len(flat) // width
                places = np.arange(rows, dtype=np.int64) + block * BLOCK_ROWS
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, width, dtype=np.int32)), pa.array(flat))
                yield pa.RecordBatch.from_arrays([pa.array(places), lists], names=["place", "whitened"])

    return blocks.mapInArrow(run, WHITENED)


class Projection(NamedTuple):
    """Rows ``(place, whitened)``, the share of each component in the variance, and the error of their covariance."""

    rows: DataFrame
    explained: list[float]
    identity_error: float | None


def _project(centred: DataFrame, n: int, size: int, components: int) -> Projection:
    """Project ``n`` centred vectors of ``size`` entries, numbered by ``place``, on their whitened components."""
    spark = centred.sparkSession
    none = Projection(spark.createDataFrame([], WHITENED), [], None)
    if not n:
        return none
    vectors = MLUtils.convertVectorColumnsFromML(centred.select("place", array_to_vector("centred").alias("vector")), "vector")
    matrix = IndexedRowMatrix(vectors, n, size).toBlockMatrix(BLOCK_ROWS, BLOCK_COLUMNS)
    covariance = _scatter(matrix) / n
    variances, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    variances, axes = variances[::-1], axes[:, ::-1]
    count = int(np.sum(variances[:components] > variances[0] * size * np.finfo(float).eps))
    if not count:
        return none
    whitening = Matrices.dense(size, count, (axes[:, :count] / np.sqrt(variances[:count])).ravel("F"))
    factor = spark.sparkContext.parallelize([((0, 0), whitening)])
    product = matrix.multiply(BlockMatrix(factor, BLOCK_COLUMNS, BLOCK_COLUMNS, size, count))
    error = float(np.abs(_scatter(product) / n - np.eye(count)).max())
    cells = product.blocks.map(lambda b: (b[0][0], b[1].numCols, bytearray(b[1].toArray().tobytes())))
    rows = stored(_rows_of(spark.createDataFrame(cells, "block long, width int, cells binary")), "whitened")
    return Projection(rows, (variances[:count] / np.trace(covariance)).tolist(), error)


def whiten(rows: DataFrame, vector: str, components: int) -> DataFrame:
    """Add the first ``components`` whitened components of each vector of whole numbers.

    Added are ``whitened`` and ``explained``, the shares of the total variance,
    both by falling variance; ``n``, the number of vectors; ``deviation``, the exact
    sum of ``(n * entry - sum of entries) ** 2``; and ``identity_error``, the largest
    difference between the covariance of the result and the identity.

    Vectors that are null, hold a null or are shorter than the longest one are
    left out.  Repeated rows count as often as they occur.  There are fewer components
    where the vectors span fewer dimensions, and none if all are equal: then the
    arrays are empty.  Other columns pass through; one that has the name of a result
    is replaced by it.
    """
    results = ("whitened", "explained", "n", "deviation", "identity_error")
    names = [c for c in rows.columns if c.lower() not in results and c != vector]
    others = F.struct(F.lit(None).cast("int").alias("_none"), *[F.col(f"`{c}`") for c in names])
    full = rows.select(others.alias("_others"), F.col(f"`{vector}`").cast("array<long>").alias("_vector"))
    full = full.where(F.col("_vector").isNotNull() & ~F.exists("_vector", lambda x: x.isNull()))
    size = full.agg(F.max(F.size("_vector"))).first()[0] or 0
    if size > BLOCK_COLUMNS:
        raise ValueError(f"vectors have {size} dimensions; at most {BLOCK_COLUMNS} can be whitened")
    placed = numbered(full.where((F.size("_vector") == size) & (F.lit(size) > 0)), [], [], "vectors")
    n, *sums = placed.agg(F.count("*"), *[F.sum(F.get("_vector", F.lit(i))) for i in range(size)]).first()

    totals = F.array(*[F.lit(s or 0).cast("long") for s in sums]).cast("array<long>")
    away = F.zip_with("_vector", totals, lambda x, total: x * n - total)
    squares = F.transform(away, lambda x: x.cast("decimal(19,0)") * x.cast("decimal(19,0)"))
    deviation = F.aggregate(squares, F.lit(0).cast("decimal(38,0)"), lambda a, b: (a + b).cast("decimal(38,0)"))
    found = _project(placed.select("place", F.transform(away, lambda x: x / F.lit(float(n))).alias("centred")), n, size, components)
    error = F.lit(found.identity_error).cast("double")
    return placed.join(found.rows, "place", "left").select(
        *[F.col(f"_others.`{c}`") for c in names], F.coalesce("whitened", F.array_repeat(F.lit(0.0), len(found.explained))).alias("whitened"),
        F.array(*map(F.lit, found.explained)).cast("array<double>").alias("explained"), F.lit(n).cast("long").alias("n"),
        deviation.alias("deviation"), error.alias("identity_error"),
    )
