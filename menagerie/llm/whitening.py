"""Whitened embeddings: their main components, each scaled to a variance of one.

The vectors' entries become whole numbers first, so the sums over all rows are exact. The covariance is
summed in tasks from centred vectors; only one matrix of dimension x dimension reaches the driver, which
splits it into components and sends them to all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute  # makes pa.compute available
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menagerie.llm.spectral import eigenvectors
from menagerie.sources.tables import scan_table, table_path

#: An entry c becomes the whole number floor(SCALE * c) + SHIFT.
SCALE = 1024
SHIFT = 100_000
#: Entries beyond this count as not finite: their whole numbers would not be exact.
LARGEST = 2.0**40
COMPONENTS = 8
#: Rows of a block of vectors in a task.
BLOCK = 4096

CELLS = "i int, j int, total decimal(38,0), share double"


def _vectors(batches, dimension: int | None):
    """(ids, whole numbers) of the vectors that are complete and finite and have the dimension."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            vectors = part.column("embedding")
            if dimension is not None:
                part = part.filter(pa.compute.equal(pa.compute.list_value_length(vectors), dimension))
            if part.num_rows == 0 or not dimension:
                continue
            entries = part.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # null becomes NaN
            entries = entries.reshape(part.num_rows, dimension)
            with np.errstate(invalid="ignore"):
                complete = (np.abs(entries) <= LARGEST).all(axis=1)
            if complete.any():
                yield part.column("vec_id").filter(pa.array(complete)), np.floor(SCALE * entries[complete]).astype(np.int64) + SHIFT


def _cells(i, j, total, share) -> pa.RecordBatch:
    total = pa.array(total, type=pa.decimal128(38, 0))
    return pa.RecordBatch.from_arrays([pa.array(i, type=pa.int32()), pa.array(j, type=pa.int32()), total, pa.array(share, type=pa.float64())], names=["i", "j", "total", "share"])


def _sum_cells(vectors: DataFrame, run) -> dict[tuple[int, int], tuple[int, float]]:
    """The cells that tasks give, summed by their place: as many rows as the matrix has cells."""
    cells = vectors.mapInArrow(run, CELLS).groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total"), F.sum("share").alias("share"))
    return {(r.i, r.j): (int(r.total or 0), r.share or 0.0) for r in cells.collect()}


def _sums(dimension: int):
    """Per dimension the exact sum of the whole numbers; in cell (-1, 0) the number of vectors."""

    def run(batches):
        n, total = 0, [0] * dimension
        for _, x in _vectors(batches, dimension):
            n += len(x)
            total = [a + int(b) for a, b in zip(total, x.sum(axis=0))]
        yield _cells([-1, *range(dimension)], [0] * (dimension + 1), [n, *total], [0.0] * (dimension + 1))

    return run


def _products(dimension: int, transform):
    """The summed products of every pair of columns that ``transform`` makes of the whole numbers, and the columns' sums."""

    def run(batches):
        products, total = None, None
        for _, x in _vectors(batches, dimension):
            y = transform(x)
            products = y.T @ y if products is None else products + y.T @ y
            total = y.sum(axis=0) if total is None else total + y.sum(axis=0)
        if products is not None:
            i, j = np.indices(products.shape).reshape(2, -1)
            n = len(total)
            yield _cells(np.append(i, [-1] * n), np.append(j, np.arange(n)), [0] * (len(i) + n), np.append(products.reshape(-1), total))

    return run


def _covariance(cells: dict, size: int, n: int) -> np.ndarray:
    """The covariance of columns whose products and sums the cells hold."""
    mean = np.array([cells[-1, j][1] for j in range(size)]) / n
    return np.array([[cells[i, j][1] for j in range(size)] for i in range(size)]) / n - np.outer(mean, mean)


def _deviations(x: np.ndarray, n: int, total: list[int]) -> list[int | None]:
    """Exact sums of (n * x - total)^2 over the dimensions; None beyond 64 bits."""
    middle = [round(t / n) if n else 0 for t in total]
    reach = max(max(abs(int(x[:, k].max()) * n - t), abs(int(x[:, k].min()) * n - t)) for k, t in enumerate(total))
    if reach * reach * x.shape[1] < 2**63 and max(abs(int(x.max())), abs(int(x.min()))) * n < 2**63 and max(map(abs, total)) < 2**63:
        return ((x * n - np.array(total, dtype=np.int64)) ** 2).sum(axis=1).tolist()
    found = [sum((n * (int(v) - m) + (n * m - t)) ** 2 for v, m, t in zip(row, middle, total)) for row in x]
    return [d if d < 2**63 else None for d in found]


def whitened(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance.

    ``embeddings`` needs vec_id and embedding (an array of numbers); other columns are ignored. The columns are
    vec_id, component, n (vectors used), deviation (the vector's squared distance from the mean times n^2, exact;
    NULL beyond 64 bits), whitened, explained (the component's share of all variance) and identity_error (the
    largest difference between the whitened values' covariance and the identity, measured over all rows).

    Vectors that are NULL or have NULL, infinite, NaN or very large entries are left out, and so are those of
    another length than the most frequent one (the longer of equally frequent ones). Repeated rows count each.
    A component without variance, as in tables of equal vectors, has whitened 0. No vectors give no rows.
    """
    vectors = embeddings.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    lengths = vectors.filter("size(embedding) > 0").groupBy(F.size("embedding").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    dimension = usual["length"] if usual else 1

    sums = _sum_cells(vectors, _sums(dimension))
    n = sums.get((-1, 0), (0, 0.0))[0]
    total = [sums[k, 0][0] if n else 0 for k in range(dimension)]
    mean = np.array([t / n if n else 0.0 for t in total])
    size = min(components, dimension)
    directions, explained, error = np.zeros((dimension, size)), np.zeros(size), 0.0
    if n:
        covariance = _covariance(_sum_cells(vectors, _products(dimension, lambda x: x - mean)), dimension, n)
        values, found = eigenvectors(covariance, size)
        trace = float(np.trace(covariance))
        varied = values > 1e-12 * trace
        directions = np.where(varied, found / np.sqrt(np.where(varied, values, 1.0)), 0.0)
        explained = values / trace if trace > 0 else explained
        check = _covariance(_sum_cells(vectors, _products(dimension, lambda x: (x - mean) @ directions)), size, n)
        error = float(np.abs(check - np.diag(varied.astype(float))).max())

    def project(batches):
        for ids, x in _vectors(batches, dimension):
            rows = np.repeat(np.arange(len(x)), size)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(rows), n, dtype=np.int64)),
                    pa.array(_deviations(x, n, total), type=pa.int64()).take(pa.array(rows)),
                    pa.array(((x - mean) @ directions).reshape(-1)),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(rows), error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.mapInArrow(project, "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")


def run_whitened(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight main whitened components of the whole ``embeddings`` table."""
    return whitened(scan_table(spark, table_path(source_dir, "embeddings")))
