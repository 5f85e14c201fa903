"""Whitening of vectors: project them on the main directions of their covariance and give each the same spread.

Every partition follows the spectrum of its vectors with one centred rank-one update
per vector. The partitions' spectra are united by further rank-one updates, some at a
time, so no task sees more than a few. What rounding has added on the way is removed at
the end: the covariance is measured in the basis found, over all vectors, and the small
matrix of these measures turns the basis into the exact components (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.eigenupdate import EPS, Spectra, add_vectors, combine, empty_spectra
from roadpulse.llm.tables import written

SETS = 16
UNITED_AT_ONCE = 64
PART_SCHEMA = "part int, body binary"


class Components(NamedTuple):
    """The number and the sums of the vectors, and unit eigenvectors of their covariance, in rows, by falling eigenvalue.

    ``total`` is the sum of all eigenvalues. Directions without variance are left out.
    """
    count: int
    sums: list[float]
    vectors: np.ndarray
    values: np.ndarray
    total: float


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor holds null or non-finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    lists = batch.column(0)
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _centred(rows: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """``rows`` less the mean. Whole numbers are scaled first, so that nothing is rounded before the difference."""
    return (rows * count - sums) / count


def _united(parts: DataFrame, unite: Callable[[list[np.ndarray]], np.ndarray], name: str) -> np.ndarray | None:
    """Reduce the numbers that each partition has sent to those of all, ``UNITED_AT_ONCE`` partitions at a time."""
    def merge(group: pd.DataFrame) -> pd.DataFrame:
        body = unite([np.frombuffer(b) for b in group.sort_values("part")["body"]])
        return pd.DataFrame({"part": [int(group["part"].min()) // UNITED_AT_ONCE], "body": [body.tobytes()]})

    parts = written(parts, name)
    while parts.count() > 1:
        parts = written(parts.groupBy(F.floor(F.col("part") / UNITED_AT_ONCE)).applyInPandas(merge, PART_SCHEMA), name)
    row = parts.first()
    return np.frombuffer(row["body"]) if row else None


def _packed(spectra: Spectra) -> np.ndarray:
    return np.concatenate([x.ravel() for x in spectra])


def _unpacked(bodies: list[np.ndarray], dims: int) -> Spectra:
    whole = np.stack(bodies)
    return Spectra(whole[:, 0], whole[:, 1: 1 + dims], whole[:, 1 + dims: 1 + 2 * dims],
                   whole[:, 1 + 2 * dims:].reshape(-1, dims, dims))


def fit(vectors: DataFrame) -> Components:
    """The components of all rows of ``vectors``, whose only column is an array; all arrays are equally long and usable."""
    column, whole = vectors.columns[0], vectors.schema[0].dataType.elementType.typeName() in ("integer", "long")
    first = vectors.first()
    dims = len(first[0]) if first else 0
    if not dims:
        return Components(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    count, *sums = vectors.agg(F.count("*"), *[F.sum(F.col(column)[i]) for i in range(dims)]).first()
    away = np.array(sums, np.int64 if whole else np.float64)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The sets take turns at the rows and are updated side by side.
        spectra = empty_spectra(SETS, dims)
        for batch in batches:
            rows = _centred(_rows(batch), count, away)
            for i in range(0, len(rows), SETS):
                given = np.arange(SETS) < len(rows) - i
                now = np.zeros((SETS, dims))
                now[given] = rows[i: i + SETS]
                spectra = add_vectors(spectra, now, given)
        if spectra.counts.any():
            yield pa.RecordBatch.from_pydict({"body": [_packed(combine(spectra)).tobytes()]})

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((dims, dims))
        for batch in batches:
            turned = _centred(_rows(batch), count, away) @ basis
            held += turned.T @ turned
        yield pa.RecordBatch.from_pydict({"body": [held.tobytes()]})

    numbered = lambda task: vectors.mapInArrow(task, "body binary").select(F.spark_partition_id().alias("part"), "body")
    spectrum = _united(numbered(follow), lambda bodies: _packed(combine(_unpacked(bodies, dims))), "spectra")
    basis = np.linalg.qr(_unpacked([spectrum], dims).vectors[0])[0]
    measured = _united(numbered(products), lambda bodies: np.sum(bodies, axis=0), "covariance")
    values, turn = np.linalg.eigh(measured.reshape(dims, dims) / count)
    values, turn = values[::-1], turn[:, ::-1]
    some = values > dims * EPS * values[0]
    return Components(count, sums, (basis @ turn).T[some], values[some], float(values.sum()))


def whitened(vector: Column, components: Components, most: int) -> Column:
    """A vector's whitened parts along the first ``most`` components, as an array; shorter if there are fewer."""
    count, sums, vectors, values, _ = components
    scaled = (vectors[:most] / np.sqrt(values[:most])[:, None]).T

    @F.pandas_udf("array<double>")
    def project(column: pd.Series) -> pd.Series:
        return pd.Series(list(_centred(np.stack(column.to_numpy()), count, np.array(sums)) @ scaled), dtype=object)
    return project(vector)


def identity_error(table: DataFrame, column: str, size: int) -> float:
    """The largest difference between the covariance of whitened parts and the identity, over the whole table."""
    of = lambda i: F.col(column)[i]
    found = table.agg(*[F.covar_pop(of(i), of(j)) - F.lit(float(i == j)) for i in range(size) for j in range(i + 1)]).first()
    return max((abs(e) for e in found if e is not None), default=0.0)


def whiten_vectors(vectors: DataFrame, most: int) -> tuple[DataFrame, Components]:
    """Whiten all usable rows of ``vectors`` (vec_id, vector) along their first ``most`` components.

    Returns a table of vec_id, vector and whitened, and the components. Vectors that are
    null, empty, hold null or non-finite components or differ in length from the most
    common length take no part. Repeated rows count each. Other columns are ignored.
    Directions without variance can't be whitened and have no component; an empty
    table has none at all.
    """
    known = vectors.select(vectors["vec_id"].alias("vec_id"), vectors["vector"].alias("vector")).where(usable(F.col("vector")))
    dims = known.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    known = known.where((F.size("vector") == (dims["dims"] if dims else 0)) & (F.size("vector") > 0))
    components = fit(known.select("vector"))
    return written(known.withColumn("whitened", whitened(F.col("vector"), components, most)), "whitened"), components
