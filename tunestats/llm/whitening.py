"""Embedding whitening by shifted Cholesky QR.

Whitening turns vectors so that their components are uncorrelated and have unit
variance.  The components come from a QR factorisation of the centred vectors,
which is never formed as a whole: a pass adds up the products of rows block by
block (a Gram matrix), its Cholesky factor R makes the rows nearly orthogonal by a
triangular solve, and the next passes repeat that on the rows so made.  A small
shift of the first Gram matrices keeps their factors invertible.  The product of
all factors has the singular values and directions of the vectors, so small
variances keep their digits, which a single covariance matrix would lose
(Fukaya et al., "Shifted Cholesky QR", 2020).

Vectors are first rounded to whole steps.  Sums of whole numbers are exact, and
equal vectors count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestats.llm.staging import staged
from tunestats.sources.tables import read_table

#: A vector entry c becomes floor(STEPS * c) + OFFSET.
STEPS = 64
OFFSET = 1_000_000
COMPONENTS = 16
#: Times that the rows are made orthogonal; the last pass only corrects rounding.
PASSES = 3
#: Rows of a block hold about this many numbers in all.
BLOCK_NUMBERS = 1 << 20


@dataclass
class Whitening:
    """What turns a vector of whole steps into components of unit variance.

    ``components`` has one unit row for each component, by falling ``variances``.
    """

    count: int
    sums: np.ndarray
    factors: list[np.ndarray] = field(default_factory=list)
    components: np.ndarray | None = None
    variances: np.ndarray | None = None
    total_variance: float = 0.0
    identity_error: float = 0.0

    def scaled_offsets(self, rows: np.ndarray) -> np.ndarray:
        """``count`` times the rows' exact distances from the mean."""
        largest = max(abs(int(rows.max(initial=0))), abs(int(rows.min(initial=0))))
        if self.count * largest < 1 << 62:
            return self.count * rows - self.sums
        return self.count * rows.astype(object) - self.sums

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return self.scaled_offsets(rows).astype(float) / self.count

    def orthogonal(self, rows: np.ndarray) -> np.ndarray:
        """Centred rows after the triangular solves with all factors so far."""
        rows = self.centred(rows)
        for factor in self.factors:
            rows = solved(rows, factor)
        return rows

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components.T / np.sqrt(self.variances)


def solved(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The rows Q with Q @ upper == rows, for an upper triangular matrix."""
    out = np.empty_like(rows)
    for i in range(len(upper)):
        out[:, i] = (rows[:, i] - out[:, :i] @ upper[:i, i]) / upper[i, i]
    return out


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The vectors in the last column of Arrow batches, as matrices of bounded size."""
    for batch in batches:
        if batch.num_rows:
            column = batch.column(batch.num_columns - 1)
            rows = column.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            step = max(1, BLOCK_NUMBERS // rows.shape[1])
            yield from (rows[at : at + step] for at in range(0, len(rows), step))


def _summed(vectors: DataFrame, of_block: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of an array that ``of_block`` gives for some of them.

    Each task adds up its blocks, so one array leaves it; Spark adds those by place.
    """

    def partial(batches):
        total = sum(of_block(rows) for rows in _blocks(batches))
        if isinstance(total, np.ndarray):
            flat = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "value"])

    sums = vectors.mapInArrow(partial, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    found = sums.orderBy("place").toPandas()
    return found["value"].to_numpy()


def in_steps(vectors: DataFrame, vector_col: str, steps: int = STEPS, offset: int = OFFSET) -> DataFrame:
    """Rows with a usable vector, and the vector in whole steps as last column ``steps``.

    Left out are null and empty vectors, those with a null, NaN or infinite entry,
    and those whose length is not the most frequent one (of several, the largest).
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.where(vector.isNotNull() & (F.size(vector) > 0) & finite)
    sizes = usable.groupBy(F.size(vector).alias("size")).agg(F.count("*").alias("n"))
    usual = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + F.lit(offset).cast("long"))
    return usable.where(F.size(vector) == (usual["size"] if usual else 0)).withColumn("steps", whole)


def fit_whitening(steps: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Components of the distinct vectors in column ``steps``; None if there is no vector.

    What reaches the driver are sums with the size of one Gram matrix.  Directions
    without variance give no component, so there may be fewer than asked for.
    """
    distinct = staged(steps.select("steps").distinct(), "whitening-vectors")
    n = distinct.count()
    if n == 0:
        return None
    model = Whitening(n, _summed(distinct, lambda rows: rows.sum(axis=0), "long"))
    size = len(model.sums)

    def gram(make: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
        def of_block(rows):
            made = make(rows)
            return made.T @ made

        return _summed(distinct, of_block, "double").reshape(width, width)

    for i in range(PASSES):
        products = gram(model.orthogonal, size)
        if i == 0:
            model.total_variance = float(np.trace(products)) / n
            if model.total_variance == 0:  # all vectors are equal
                model.components, model.variances = np.empty((0, size)), np.empty(0)
                return model
        if i < PASSES - 1:
            rounding = min(11 * size * (n + size + 1) * np.finfo(float).eps, 1e-6)
            shifted = products + rounding * np.trace(products) * np.eye(size)
            model.factors.append(np.linalg.cholesky(shifted).T)
    # Now the rows are orthogonal, but for directions without variance, which have no
    # Cholesky factor.  So the last factor is the symmetric root.
    values, directions = np.linalg.eigh(products)
    composed = np.sqrt(np.maximum(values, 0))[:, None] * directions.T
    for factor in reversed(model.factors):
        composed = composed @ factor
    _, singular, directions = np.linalg.svd(composed)
    real = singular > singular[0] * max(n, size) * np.finfo(float).eps
    keep = min(components, int(real.sum()))
    model.components, model.variances = directions[:keep], singular[:keep] ** 2 / n
    model.factors = []
    model.identity_error = float(np.abs(gram(model.whitened, keep) / n - np.eye(keep)).max())
    return model


def whiten(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    components: int = COMPONENTS,
) -> DataFrame:
    """The whitened components of each vector, fitted to all distinct vectors.

    One row for each usable vector (see ``in_steps``) and component: vec_id,
    component (from 1, by falling variance), n (distinct vectors), deviation (squared
    distance from the mean times n * n, exact; null if it exceeds a long), whitened
    (the component in standard deviations), explained (its share of all variance) and
    identity_error (how far the whitened vectors' covariance is from the identity).

    Repeated rows stay repeated, and a null id stays null.  Vectors that are all equal
    have no component and give no rows, as does an empty table.  Other columns are not
    read.
    """
    rows = staged(in_steps(vectors.select(id_col, vector_col), vector_col).select(F.col(id_col).alias("vec_id"), "steps"), "whitening-steps")
    model = fit_whitening(rows, components)
    id_type = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, deviation long, values array<double>"
    if model is None:
        model = Whitening(0, np.empty(0), components=np.empty((0, 0)), variances=np.empty(0))

    def projected(batches):
        for batch in batches:
            done = 0
            for block in _blocks([batch]):
                ids = batch.column(0).slice(done, len(block))
                done += len(block)
                offsets = model.scaled_offsets(block)
                fits = np.square(offsets.astype(float)).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                exact = np.where(fits, np.square(offsets).sum(axis=1), 0).astype(np.int64)
                white = model.whitened(block)
                starts = pa.array(np.arange(len(block) + 1, dtype=np.int32) * white.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(exact, mask=~fits), pa.ListArray.from_arrays(starts, pa.array(white.ravel()))],
                    ["vec_id", "deviation", "values"],
                )

    shares = model.variances / (model.total_variance or 1)
    explained: Column = F.array(*(F.lit(float(share)) for share in shares)).cast("array<double>")
    return (
        rows.mapInArrow(projected, schema)
        .select("vec_id", "deviation", F.posexplode("values").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(model.count).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("at")).alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of all embeddings."""
    return whiten(read_table(spark, data_dir, "embeddings"))
