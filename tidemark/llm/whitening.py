"""Whitening vectors, with every distinct vector fitted and transformed once.

Vectors are put on a grid of whole numbers, on which equal vectors meet exactly.  The
distinct ones and their counts give exact sums, then a covariance whose rows are centred
and weighted by the counts, and each distinct vector is projected once.  Rows find their
result again by a digest of the vector, so the vectors themselves are shuffled only to be
grouped.

The driver holds the covariance, whose size depends on the dimension alone.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.settings import cut_lineage

# Runs in Python workers; shipped by value so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Entries on the grid stay below this, which keeps sums over 10^11 rows exact in 64 bits.
LARGEST = 2**24
# A vector with more than this share of all rows is joined by broadcast; only so many can have it.
COMMON = 1 / 1000
# Directions with a smaller part of the variance hold nothing but rounding.
NOISE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """Whitened rows and what the fit says about them.

    ``count`` is the number of fitted rows, ``explained`` each component's part of the
    variance, and ``identity_error`` the largest difference between the covariance of
    the whitened vectors and the identity.
    """

    rows: DataFrame
    count: int
    explained: list[float]
    identity_error: float


def to_grid(vector: Column, steps: int, offset: int = 0) -> Column:
    """``floor(steps * c) + offset`` for every entry ``c`` of a vector of numbers.

    Null if the vector is null or empty, or an entry is null, not finite or too large for
    exact sums.
    """
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < (LARGEST - abs(offset)) / steps, F.lit(False)))
    scaled = F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + offset)
    return F.when(usable & (F.size(vector) > 0), scaled)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _total(
    vectors: DataFrame, column: str, width: int, kind: str, add: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """The sum of ``add(vectors, weights)`` over all batches of rows, a matrix of so many columns.

    Every task sums its own rows; the lines of the sums are then added up in separate tasks.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(add(_matrix(batch.column(0), width), batch.column(1).to_numpy()) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"line": pa.array(range(len(total)), pa.int32()), "sums": list(total)})

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, part in zip(batch.column(0).to_pylist(), _matrix(batch.column(1), width), strict=True):
                found[line] = found.get(line, 0) + part
        if found:
            yield pa.RecordBatch.from_pydict({"line": pa.array(list(found), pa.int32()), "sums": list(found.values())})

    schema = f"line int, sums array<{kind}>"
    parts = vectors.select(column, "weight").mapInArrow(sums, schema)
    return np.array([row["sums"] for row in sorted(parts.repartition("line").mapInArrow(lines, schema).collect())])


def _covariance(vectors: DataFrame, column: str, width: int, centre: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    def products(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        x = centre(x)
        return x.T @ (x * weights[:, None])

    return _total(vectors, column, width, "double", products)


def _without_result(rows: DataFrame) -> Whitening:
    empty = rows.where(F.lit(False)).withColumn("whitened", F.lit(None).cast("array<double>"))
    return Whitening(empty.withColumn("deviation", F.lit(None).cast("decimal(38,0)")), 0, [], 0.0)


def whiten(rows: DataFrame, vector: str, components: int, weigh_copies: bool = True) -> Whitening:
    """Project ``rows`` on the ``components`` directions of most variance, each scaled to variance 1.

    ``vector`` names a column of whole numbers (see ``to_grid``).  Rows without one are
    left out, as are those whose vector has another length than most.  The fit counts
    every row or, with ``weigh_copies=False``, each distinct vector once.

    The resulting rows have all columns of ``rows`` and two more, which replace columns of
    their names: ``whitened``, one number per component, and ``deviation``, the exact
    squared distance from the mean times the squared number of fitted rows.  Directions
    without variance are no components.  If there are none at all, as in an empty table
    or among equal vectors, no rows are returned.
    """
    rows = rows.select(*[c for c in rows.columns if c not in ("whitened", "deviation")])
    digits = F.array_join(F.transform(vector, lambda x: x.cast("string")), ",")
    keyed = rows.where(F.col(vector).isNotNull()).withColumn("_digest", F.unhex(F.sha2(digits, 256)))
    distinct = cut_lineage(
        keyed.groupBy("_digest", F.col(vector).alias("x")).agg(F.count("*").alias("copies")), "whitening"
    )
    lengths = distinct.groupBy(F.size("x").alias("width")).agg(F.sum("copies").alias("rows")).collect()
    if not lengths:
        return _without_result(rows)
    width = max((row["rows"], row["width"]) for row in lengths)[1]
    distinct = distinct.where(F.size("x") == width).withColumn(
        "weight", F.col("copies") if weigh_copies else F.lit(1).cast("long")
    )

    count, copies = distinct.agg(F.sum("weight"), F.sum("copies")).first()
    sums = _total(distinct, "x", width, "bigint", lambda x, weights: (weights @ x)[None, :])[0]
    # The mean as a whole number and a remainder, so differences to it stay exact.
    whole, rest = sums // count, sums % count
    mean = rest / count
    covariance = _covariance(distinct, "x", width, lambda x: (x - whole) - mean) / count
    values, directions = np.linalg.eigh(covariance)
    variance = float(np.trace(covariance))
    used = [i for i in range(width - 1, -1, -1)[:components] if values[i] > NOISE * variance]
    if not used:
        return _without_result(rows)
    projection = directions[:, used] / np.sqrt(values[used])
    high, low = rest >> 20, rest & (2**20 - 1)
    rest_squared = sum(r * r for r in rest.tolist())

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _matrix(batch.column(1), width) - whole
            products = zip(((near * near).sum(1)).tolist(), (near @ high).tolist(), (near @ low).tolist(), strict=True)
            deviation = [
                Decimal(count * count * square - 2 * count * ((h << 20) + l) + rest_squared) for square, h, l in products
            ]
            yield pa.RecordBatch.from_pydict({
                "_key": batch.column(0), "copies": batch.column(2), "weight": batch.column(3),
                "whitened": pa.array(list((near - mean) @ projection), pa.list_(pa.float64())),
                "deviation": pa.array(deviation, pa.decimal128(38, 0)),
            })

    projected = cut_lineage(
        distinct.select("_digest", "x", "copies", "weight").mapInArrow(
            transform, "_key binary, copies long, weight long, whitened array<double>, deviation decimal(38,0)"
        ),
        "whitening",
    )
    reached = _covariance(projected, "whitened", len(used), lambda y: y) / count
    return Whitening(
        _joined_back(keyed, projected, copies).drop("_digest"), count, (values[used] / variance).tolist(),
        float(np.abs(reached - np.eye(len(used))).max()),
    )


def _joined_back(keyed: DataFrame, projected: DataFrame, rows: int) -> DataFrame:
    """Every row with the result of its vector; the rows of a very common vector stay where they are."""
    common = F.col("copies") > COMMON * rows
    results = projected.select("_key", "whitened", "deviation", common.alias("common"))
    few = F.broadcast(results.where("common").drop("common"))
    many = results.where("not common").drop("common")
    same = F.col("_digest") == F.col("_key")
    rare = keyed.join(few.select("_key"), same, "left_anti")
    return keyed.join(few, same).drop("_key").unionByName(rare.join(many, same).drop("_key"))
