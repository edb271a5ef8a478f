"""Compressed vectors: each part of a vector is replaced by its nearest codebook entry.

Components become integers. A vector is cut into equal parts, and each part position has
a codebook of typical parts, found by rounds of assigning and averaging. Vectors are
compared with the entries over value dictionaries: a batch has few distinct integers in a
dimension, so their squared differences to all entries are tabulated once, and the distance of a
part is a sum of table rows, looked up by the vector's places in the dictionaries.

All arithmetic is on integers, so results do not depend on how the rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.session import materialize

# Vectors that are compared at once.
VECTORS_AT_ONCE = 4096


def with_integers(vectors: DataFrame, vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """``row, integers``: each row whose vector can be used, as a struct, with floor(``scale`` * x)
    of the components. A vector that is null or empty, or holds null or non-finite components, can't."""
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (vectors.filter(F.coalesce(usable, F.lit(False)))
            .select(F.struct(*[F.col(f"`{c}`") for c in vectors.columns]).alias("row"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("integers")))


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    numbers = lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    # Beyond this limit a sum of squared differences might not fit in 64 bits.
    if len(numbers) and max(numbers.max(), -numbers.min()) > (2 ** 62 // width) ** 0.5 / 2:
        raise ArithmeticError("a vector's components are too large for 64-bit distances")
    return numbers


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and part, the nearest entry (the first of equally near ones) and its squared
    distance. ``codebooks`` is shaped (parts, entries, part width); ``vectors`` holds integers."""
    n_parts, n_entries, width = codebooks.shape
    codes = np.empty((len(vectors), n_parts), np.int64)
    errors = np.empty_like(codes)
    for part, entries in enumerate(codebooks):
        distance = 0
        for i in range(width):
            values, place = np.unique(vectors[:, part * width + i], return_inverse=True)
            table = np.square(values[:, None] - entries[:, i])
            # Small numbers take half the memory traffic.
            distance += (table.astype(np.int32) if table.max() < 2 ** 31 // width else table)[place]
        codes[:, part] = distance.argmin(axis=1)
        errors[:, part] = distance[np.arange(len(vectors)), codes[:, part]]
    return codes, errors


def _sums_of_assigned(codebooks: np.ndarray):
    n_parts, n_entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_parts, n_entries), np.int64)
        sums = np.zeros((n_parts, n_entries, width), np.int64)
        for batch in batches:
            rows = _matrix(batch.column(0), n_parts * width)
            for first in range(0, len(rows), VECTORS_AT_ONCE):
                vectors = rows[first:first + VECTORS_AT_ONCE]
                codes, _ = nearest_entries(vectors, codebooks)
                for part in range(n_parts):
                    counts[part] += np.bincount(codes[:, part], minlength=n_entries)
                    np.add.at(sums[part], codes[:, part], vectors[:, part * width:(part + 1) * width])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(x, width)) for x in (part, entry)]
            + [pa.array(np.tile(np.arange(width), len(part))), pa.array(sums[part, entry].ravel()),
               pa.array(np.repeat(counts[part, entry], width))], names=["part", "entry", "place", "total", "n"])

    return run


def train_codebooks(rows: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks, shaped (parts, entries, part width), for the ``integers`` of ``rows``.

    They start as the parts of the ``entries`` vectors with the smallest ``vec_id`` (null last;
    rows that repeat an id in the order of their components), or of all if there are fewer.
    Each round assigns every part to its nearest entry and moves the entries to the means of
    their parts, rounded down; an entry without parts stays. Only the entries and one sum for
    each reach the driver. All vectors must have the same width, a multiple of ``parts``.
    Without rows the codebooks are empty.
    """
    first = rows.orderBy(F.col("row.vec_id").asc_nulls_last(), "integers").limit(entries).select("integers").collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    start = np.array([r.integers for r in first], np.int64)
    codebooks = start.reshape(len(start), parts, -1).swapaxes(0, 1).copy()
    for _ in range(rounds):
        sums = (rows.select("integers")
                .mapInArrow(_sums_of_assigned(codebooks), "part long, entry long, place long, total long, n long")
                .groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas())
        codebooks[sums["part"], sums["entry"], sums["place"]] = sums["total"] // sums["n"]
    return codebooks


def compress(integers: Column | str, codebooks: np.ndarray) -> Column:
    """``struct<codes: array<int>, error: long>``: the nearest entry of each part, and the squared
    distances to them, summed."""
    n_parts, _, width = codebooks.shape

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in arrays:
            rows = _matrix(lists, n_parts * width) if len(lists) else np.zeros((0, n_parts * width), np.int64)
            found = [nearest_entries(rows[i:i + VECTORS_AT_ONCE], codebooks) for i in range(0, len(rows), VECTORS_AT_ONCE)]
            codes = np.concatenate([np.empty((0, n_parts), np.int64)] + [c for c, _ in found])
            errors = np.concatenate([np.empty((0, n_parts), np.int64)] + [e for _, e in found])
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, n_parts), pa.int32()),
                                          pa.array(codes.ravel(), pa.int32())), pa.array(errors.sum(axis=1))],
                names=["codes", "error"])

    return F.arrow_udf(run, "struct<codes: array<int>, error: long>")(integers)


def restore(codes: Column | str, codebooks: np.ndarray, scale: int = 1024) -> Column:
    """``array<float>``: the vector that codes stand for, in the middle of each component's step."""
    n_parts = len(codebooks)

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in arrays:
            chosen = codebooks[np.arange(n_parts), lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_parts)]
            values = (chosen.reshape(len(lists), -1) + 0.5) / scale
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(lists) + 1) * values.shape[1], pa.int32()),
                                           pa.array(values.ravel(), pa.float32()))

    return F.arrow_udf(run, "array<float>")(codes)


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
                     scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` (vec_id, embedding and any other columns) with ``codes`` and ``error``, which
    take the place of columns of that name, and the codebooks.

    Rows whose vector can't be used (see :func:`with_integers`) are left out. Rows that
    repeat an id or a vector are kept, each with its codes.
    """
    rows = materialize(with_integers(vectors, scale=scale), "integer_vectors")
    codebooks = train_codebooks(rows, parts, entries, rounds)
    coded = rows.withColumn("coded", compress("integers", codebooks))
    others = [F.col(f"row.`{c}`") for c in vectors.columns if c.lower() not in ("codes", "error")]
    return coded.select(*others, "coded.codes", "coded.error"), codebooks
