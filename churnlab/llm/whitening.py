"""Whiten embeddings by principal components of their exact integer covariance.

Entries are rounded down to whole steps, so sums and products over all vectors
are exact whatever their order. The components come from the characteristic
polynomial of the scatter matrix; only sums per pair of dimensions leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.common import saved
from churnlab.llm.exact_spectrum import leading_components
from churnlab.session import ship_package
from churnlab.sources.tables import read_table

# Added to every step number. Covariances don't depend on it, so the sums leave it out.
OFFSET = 1_000_000
# Entries whose step number is larger than this, either way, count as not finite.
LARGEST = 1 << 52


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product of integers: by doubles or 64-bit numbers where they are exact, else by Python integers."""
    if not a.size or not b.size:
        return np.zeros((a.shape[0], *b.shape[1:]), dtype=np.int64)
    most = int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[-1]
    if most < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    kind = np.int64 if most < 1 << 63 else object
    return a.astype(kind) @ b.astype(kind)


def _matrix(vectors: pa.Array, entry: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Rows of equally long lists as a matrix."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return entry(values).reshape(len(vectors), -1)


def _pair_sums(column: str, entry: Callable[[np.ndarray], np.ndarray], product: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: pa.DataType):
    """Per task: sums over rows of 1, of each entry, and of each product of two; as ``i``, ``j``, ``total``.

    Each row starts with a 1, so that all of these are products of two columns.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                rows = _matrix(batch.column(column), entry)
                rows = np.column_stack([np.ones(len(rows), rows.dtype), rows])
                part = product(rows.T, rows).astype(object)
                total = part if total is None else total + part
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j].tolist(), kind)], names=["i", "j", "total"])
    return run


def _symmetric(sums: DataFrame) -> np.ndarray | None:
    """Sums of all tasks as a symmetric matrix: one row per pair of dimensions comes to the driver."""
    rows = sums.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    if not rows:
        return None
    matrix = np.zeros((max(r.j for r in rows) + 1,) * 2, dtype=object)
    for r in rows:
        matrix[r.i, r.j] = matrix[r.j, r.i] = r.total
    return matrix


def whiten(vectors: DataFrame, components: int = 32, steps: int = 64) -> DataFrame:
    """Vectors by their leading principal components, each scaled to variance 1.

    Reads ``vec_id`` and ``embedding``. An entry c becomes the whole number
    x = floor(``steps`` * c) + 1,000,000. Left out are null vectors, those holding
    null or non-finite entries or entries beyond 2**52 steps, and those not of the commonest
    length (of equally common ones the larger). All others count, repeated rows as often as they appear.
    Returns ``vec_id``, ``n`` (vectors that count), ``deviation`` (exact sum over
    dimensions of (n * x - sum of x)**2), ``whitened`` (one number per component, by
    falling eigenvalue; null for a component without variance), ``explained`` (its
    share of the variance) and ``identity_error`` (largest absolute entry of the
    whitened vectors' covariance less the identity, over components with variance).
    Variances divide by n. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = vectors.select("vec_id", "embedding").filter(F.expr(
        f"size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(cast(x AS double)) * {steps} < {LARGEST})"))
    length = whole.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    whole = whole.filter(F.size("embedding") == (length.d if length else 0))

    def step_number(c: np.ndarray) -> np.ndarray:
        return np.floor(steps * c).astype(np.int64)

    moments = _symmetric(whole.mapInArrow(_pair_sums("embedding", step_number, exact_product, pa.decimal128(38)), "i long, j long, total decimal(38,0)"))
    if moments is None:
        n, sums, roots, axes = 0, np.zeros(0, dtype=object), [], np.zeros((0, 0))
        trace = 0
    else:
        moments = np.vectorize(int, otypes=[object])(moments)
        n, sums = moments[0, 0], moments[0, 1:]
        scatter = n * moments[1:, 1:] - np.outer(sums, sums)  # n * n times the covariance
        roots, axes = leading_components(scatter, components)
        trace = int(np.trace(scatter))
    deviations = [float(r.sqrt()) / n for r in roots]
    shares = [float(r / trace) if trace else 0.0 for r in roots]
    varied = sum(d > 0 for d in deviations)
    scaled = axes[:, :varied] / np.array(deviations[:varied])
    own = int(exact_product(sums[None, :], sums)[0]) if n else 0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column("embedding"), step_number)
            squares = exact_product(x[:, None, :], x[:, :, None])[:, 0, 0].astype(object)
            deviation = n * n * squares - 2 * n * exact_product(x, sums).astype(object) + own
            fits = n * int(np.abs(x).max()) + int(np.abs(sums).max()) < 1 << 63
            centred = ((n * x - sums.astype(np.int64)) if fits else (n * x.astype(object) - sums)).astype(np.float64) / n
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(deviation.tolist(), pa.decimal128(38)), pa.array(list(centred @ scaled), pa.list_(pa.float64()))],
                names=["vec_id", "deviation", "varied"])

    projected = saved(whole.mapInArrow(project, "vec_id long, deviation decimal(38,0), varied array<double>"), "whitened")
    # The rows were centred before the projection, so their products need no further centring but for rounding.
    spread = _symmetric(projected.mapInArrow(_pair_sums("varied", lambda w: w, np.matmul, pa.float64()), "i long, j long, total double")) if varied else None
    error = 0.0
    if spread is not None:
        means = spread[0, 1:].astype(np.float64) / n
        error = float(np.abs(spread[1:, 1:].astype(np.float64) / n - np.outer(means, means) - np.eye(varied)).max())
    still = F.array_repeat(F.lit(None).cast("double"), len(roots) - varied)
    return projected.select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", F.concat("varied", still).alias("whitened"),
                            F.array(*map(F.lit, shares)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per embedding and component, of the 32 leading components."""
    return (whiten(read_table(spark, base_dir, "embeddings"))
            .select("vec_id", F.posexplode("whitened").alias("at", "whitened"), "n", "deviation", "explained", "identity_error")
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"), "whitened",
                    F.col("explained")[F.col("at")].alias("explained"), "identity_error"))
