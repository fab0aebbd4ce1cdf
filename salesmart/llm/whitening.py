"""Whiten embeddings along the leading components of their covariance.

The covariance matrix is never formed. Each of its products with a block of directions is one pass
over the vectors, which are centred before they are multiplied; the solver keeps only a few
directions on the driver, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Scratch
from .eigen import leading_eigenpairs

STEP = 1024         # vectors are rounded down to multiples of 1 / STEP
LARGEST = 1e6       # entries beyond it count as this large, so that sums stay exact
_RESULT = "struct<deviation: decimal(38,0), whitened: array<double>>"


def _whole_steps(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of integers, in steps of 1 / STEP."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    return np.floor(STEP * np.clip(entries, -LARGEST, LARGEST)).astype(np.int64)


def usable_vectors(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Rows with a complete finite vector of the usual length, and that length.

    The usual length is the most frequent one, the larger one in a tie; 0 without any vector.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    complete = vectors.where(F.coalesce(finite & (F.size(column) > 0), F.lit(False)))
    usual = complete.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = usual["size"] if usual else 0
    return complete.where(F.size(column) == size), size


def _sum_over(blocks: DataFrame, size: int, shape: tuple[int, int], part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum ``part(rows)``, a matrix of ``shape``, over all blocks of rows.

    Every task adds up its own blocks. Tasks are added as decimals, so the sum does not depend
    on their order.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for block in batch.column("rows"):
                total += part(np.frombuffer(block.as_buffer(), np.int32).reshape(-1, size).astype(float))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = blocks.mapInArrow(scan, "cell long, value double").groupBy("cell").agg(
        F.sum(F.col("value").cast("decimal(38,10)")).cast("double").alias("value")).toArrow()
    out = np.zeros(shape[0] * shape[1])
    out[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return out.reshape(shape)


def _packed(column: str, size: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _whole_steps(batch.column(column), size)
            yield pa.RecordBatch.from_arrays([pa.array([rows.astype(np.int32).tobytes()], pa.binary()), pa.array([len(rows)]),
                                              pa.array([rows.sum(axis=0)])], ["rows", "n", "sums"])
    return scan


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 8) -> DataFrame:
    """Project every vector on the leading components, scaled to unit variance.

    Entries are rounded down to steps of 1 / 1024 and counted in steps. Adds to each row: ``n``
    (vectors), ``deviation`` (squared distance from the mean, times n squared, exact),
    ``whitened`` and ``explained`` (one number per component, by falling variance),
    ``identity_error`` (how far the covariance of the whitened vectors is from the identity).
    Input columns of these names are replaced, all others kept.

    Rows are left out if their vector is null or empty, holds null, NaN or infinite entries, or has
    another length than most. Repeated rows count each time. A component without variance has
    null in ``whitened`` and explains 0. Vectors shorter than ``components`` give fewer components.
    """
    rows, size = usable_vectors(vectors, column)
    spark, added = vectors.sparkSession, ("n", "deviation", "whitened", "explained", "identity_error")
    with Scratch(spark, "whitening") as scratch:
        blocks = scratch.write(rows.select(column).mapInArrow(_packed(column, size), "rows binary, n long, sums array<long>"))
        n = blocks.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        found = blocks.select(F.posexplode("sums").alias("i", "s")).groupBy("i").agg(F.sum("s")).toArrow()
        sums = np.zeros(size, np.int64)
        sums[found.column(0).to_numpy()] = found.column(1).to_numpy()
        mean = sums / max(n, 1)

        def covariance_times(block: np.ndarray) -> np.ndarray:
            def part(x: np.ndarray) -> np.ndarray:
                return (x - mean).T @ ((x - mean) @ block)
            return _sum_over(blocks, size, block.shape, part) / n

        trace = _sum_over(blocks, size, (1, 1), lambda x: np.square(x - mean).sum(keepdims=True))[0, 0] / n if n else 0.0
        values, axes = leading_eigenpairs(covariance_times, size, components) if trace else (np.zeros(min(components, size)),) * 2
        spread = values > 1e-12 * trace
        values = np.where(spread, values, 0)
        if spread.any():
            axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), np.arange(len(values))] < 0, -1, 1)
            scaled = axes[:, spread] / np.sqrt(values[spread])
            gram = _sum_over(blocks, size, (spread.sum(),) * 2, lambda x: ((x - mean) @ scaled).T @ ((x - mean) @ scaled)) / n
            error = float(np.abs(gram - np.eye(len(gram))).max())
        else:
            scaled, error = np.zeros((size, 0)), 0.0

    @F.arrow_udf(_RESULT)
    def project(column: pa.Array) -> pa.Array:
        x = _whole_steps(column, size)
        deviation = [Decimal(sum(v * v for v in row)) for row in (n * x - sums).tolist()]
        out = np.full((len(x), len(values)), np.nan)
        out[:, spread] = (x - mean) @ scaled
        flat = pa.array(out.ravel(), from_pandas=True)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(values), pa.int32()), flat)
        return pa.StructArray.from_arrays([pa.array(deviation, pa.decimal128(38, 0)), lists], ["deviation", "whitened"])

    explained = F.lit([float(v / trace) if trace else 0.0 for v in values]) if size else F.expr("cast(array() as array<double>)")
    rows = rows.drop(*(c for c in added if c != column)).withColumn("_whitened", project(column))
    return rows.select(*(c for c in rows.columns if c not in ("_whitened", *added)), F.lit(n).cast("bigint").alias("n"),
                       "_whitened.deviation", "_whitened.whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))
