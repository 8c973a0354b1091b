"""Whiten vectors by the covariance of the distinct ones.

Equal vectors are grouped first, so each distinct one is stored, multiplied and
whitened once, however many rows hold it.  In the fit it weighs one or, with
``weigh_copies``, as often as it occurs.  Tasks subtract the mean before they multiply,
and return one matrix each; their sum is as large as the dimensions, not the rows, and
its eigenvectors are found in one place.  Whitened vectors then go back to their rows.

Rows find their vector by a 128-bit hash, so the join moves no vectors.  Vectors with more
than a ``1 / HOT`` share of all rows, at most ``HOT`` of them, are broadcast instead.

Vectors hold whole numbers, null in none of them.  Rows without a vector or with an empty one are left out, as are
those whose number of dimensions is not the most frequent one (the larger of equal ones).
Components without any variance cannot be whitened and are left out too, so equal vectors
alone, or no vectors, give no rows.  Repeated rows are returned one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsbeat.session import fresh_dir

COMPONENTS = 16
HOT = 10_000
KEY = ["hash_a", "hash_b"]


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _add_up(points: DataFrame, column: str, kind: str, of_batch: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of a matrix that is made from vectors and weights; tasks add up their own batches."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of_batch(_matrix(batch.column(0)), batch.column(1).to_numpy())
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["row", "part"])

    def add(table: pa.Table) -> pa.Table:
        total = _matrix(table["part"].combine_chunks()).sum(axis=0)
        return pa.table({"row": table["row"][:1], "part": pa.array([total])})

    schema = f"row int, part array<{kind}>"
    parts = points.select(column, "weight").mapInArrow(partial, schema).groupBy("row").applyInArrow(add, schema)
    return np.array([r.part for r in parts.orderBy("row").collect()])


def _covariance(points: DataFrame, column: str, n: int, centre: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    def product(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = centre(vectors)
        return (centred * weights[:, None]).T @ centred

    return _add_up(points, column, "double", product) / n


def _group(rows: DataFrame, weigh_copies: bool) -> DataFrame:
    """The distinct vectors with their key, copies and weight, stored in the shared folder."""
    grouped = rows.groupBy("x").agg(F.count("*").alias("copies")).select(
        "x", F.xxhash64("x").alias("hash_a"), F.xxhash64(F.lit(1), "x").alias("hash_b"), "copies",
        (F.col("copies") if weigh_copies else F.lit(1).cast("long")).alias("weight"))
    path = fresh_dir(rows.sparkSession, "distinct-vectors")
    grouped.write.parquet(path)
    points = rows.sparkSession.read.parquet(path)
    size = points.groupBy(F.size("x").alias("size")).agg(F.sum("copies").alias("rows")).orderBy(F.desc("rows"), F.desc("size")).first()
    return points.filter(F.size("x") == (size["size"] if size else 0))


def whiten(rows: DataFrame, vector: str = "x", components: int = COMPONENTS, weigh_copies: bool = False) -> DataFrame:
    """The rows with the columns of the whitening, in place of any of the same names.

    ``whitened`` has one value for each of the first ``components`` components,
    by falling variance, and ``explained`` their shares of all variance.  ``n`` is
    the number of vectors fitted, ``deviation`` the sum over all dimensions of
    (n * x - sum)^2, exactly, and ``identity_error`` how far the covariance of the
    whitened vectors is from the identity at most.
    """
    spark = rows.sparkSession
    added = {"n": "long", "deviation": "decimal(38,0)", "whitened": "array<double>", "explained": "array<double>",
             "identity_error": "double"}
    x = F.col(vector).cast("array<long>")
    kept = [c for c in rows.columns if c not in added]
    keyed = rows.select(F.struct(*kept).alias("row"), F.xxhash64(x).alias("hash_a"), F.xxhash64(F.lit(1), x).alias("hash_b"))
    points = _group(rows.filter(F.size(vector) > 0).select(x.alias("x")), weigh_copies)
    total, n = points.agg(F.sum("copies"), F.sum("weight")).first()
    nothing = rows.select(*kept).filter("false").withColumns({c: F.lit(None).cast(kind) for c, kind in added.items()})
    if not n:
        return nothing

    sums = [int(s) for s in _add_up(points, "x", "long", lambda x, w: (x * w[:, None]).sum(axis=0, keepdims=True))[0]]
    # Whole numbers near the mean are subtracted first, so nothing is lost to rounding.
    near = np.array([s // n for s in sums])
    rest = np.array([s % n for s in sums], np.float64) / n
    covariance = _covariance(points, "x", n, lambda x: (x - near) - rest)
    variance, directions = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-variance) if variance[i] > variance[-1] * len(sums) * 1e-14][:components]
    if not order or variance[-1] <= 0:
        return nothing
    project = directions[:, order] / np.sqrt(variance[order])
    left = [s % n for s in sums]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            offset = _matrix(batch.column(0)) - near
            # Numbers of any size are exact as Python's own.
            small = n * (int(np.abs(offset).max()) + 1) < 2 ** 31 / len(left) ** 0.5
            exact = ((offset if small else offset.astype(object)) * n - np.array(left, None if small else object)) ** 2
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([Decimal(int(d)) for d in exact.sum(axis=1)], pa.decimal128(38, 0)),
                 pa.array(list((offset - rest) @ project), pa.list_(pa.float64()))],
                ["hash_a", "hash_b", "copies", "weight", "deviation", "whitened"])

    path = fresh_dir(spark, "whitened-vectors")
    points.select("x", *KEY, "copies", "weight").mapInArrow(
        transform, "hash_a long, hash_b long, copies long, weight long, deviation decimal(38,0), whitened array<double>").write.parquet(path)
    done = spark.read.parquet(path)
    mean = _add_up(done, "whitened", "double", lambda x, w: (x * w[:, None]).sum(axis=0, keepdims=True))[0] / n
    error = np.abs(_covariance(done, "whitened", n, lambda x: x - mean) - np.eye(len(order))).max()

    is_hot = F.col("copies") * HOT > total
    done = done.drop("weight")
    hot = F.broadcast(done.filter(is_hot).drop("copies"))
    found = keyed.join(hot, KEY).unionByName(
        keyed.join(F.broadcast(done.filter(is_hot).select(*KEY)), KEY, "left_anti").join(done.filter(~is_hot).drop("copies"), KEY))
    shares = variance[order] / variance.sum()
    return found.select("row.*", F.lit(n).alias("n"), "deviation", "whitened",
                        F.array(*[F.lit(float(s)) for s in shares]).alias("explained"), F.lit(float(error)).alias("identity_error"))
