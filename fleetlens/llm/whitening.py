"""Whitening of embeddings by incremental eigendecomposition.

Partitions keep the eigenvalues and eigenvectors of the scatter of their rows.  Each centred row is
a rank-one update, whose new eigenvalues are the roots of a secular equation.  The spectra of
partitions combine by such updates too, one for each scaled eigenvector, in rounds of bounded size.
A last distributed pass measures the covariance in the basis found and corrects it (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.partitions import spread
from fleetlens.llm.storage import stored

#: Entries of this size or more cannot be scaled to whole numbers and count as not finite.
LARGEST_ENTRY = 1e12
#: Spectra that one task combines.
SPECTRA_PER_TASK = 16
SPECTRUM = "part long, eigenvalues array<double>, vectors array<double>"
EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: count and sums of the fitted vectors, eigenpairs and total variance."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray  # one column for each
    variance: float
    identity_error: float

    @property
    def projection(self) -> np.ndarray:
        return self.components / np.sqrt(self.eigenvalues)


def _secular_roots(poles: np.ndarray, z: np.ndarray) -> np.ndarray:
    """``poles[i] - root[j]`` for all roots of 1 + sum(z_i^2 / (poles_i - x)) = 0.

    Each root lies between two rising poles, the last within |z|^2 above its pole.  Bisection
    measures it from the nearer pole, which keeps small differences exact.
    """
    gaps = np.append(np.diff(poles), z @ z)
    squares = (z * z)[:, None]

    def value(differences):
        return 1 + (squares / differences).sum(0)

    from_left = poles[:, None] - poles
    to_right = value(from_left - gaps / 2) < 0
    to_right[-1] = False
    start = np.where(to_right, np.append(poles[1:], 0), poles)
    from_start = poles[:, None] - start
    low, high = np.where(to_right, -gaps / 2, 0), np.where(to_right, 0, gaps / 2)
    high[-1] = gaps[-1]
    for _ in range(60):
        middle = (low + high) / 2
        below = value(from_start - middle) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    # The end that is not the pole itself.
    return from_start - np.where(to_right, low, high)


def rank_one_update(eigenvalues: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising eigenvalues and eigenvectors (columns) of a symmetric matrix after adding row * row'."""
    z, vectors, length = row @ vectors, vectors.copy(), row @ row
    scale = max(eigenvalues[-1], length)
    # Deflation: of equal eigenvalues only one takes part, and none that the row has no share in.
    for i in np.flatnonzero(np.diff(eigenvalues) <= 8 * EPS * scale):
        if r := np.hypot(z[i], z[i + 1]):
            c, s = z[i + 1] / r, z[i] / r
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0, r
    active = np.flatnonzero(np.abs(z) > 8 * EPS * np.sqrt(scale))
    if not len(active):
        return eigenvalues, vectors
    poles = eigenvalues[active]
    differences = _secular_roots(poles, z[active])
    # The row for which the computed roots are exact; it keeps the eigenvectors orthogonal.
    apart = poles[:, None] - poles
    np.fill_diagonal(apart, -1)
    exact = np.sqrt(np.abs(np.prod(differences / apart, axis=1)))
    turned = np.copysign(exact, z[active])[:, None] / differences
    vectors[:, active] = vectors[:, active] @ (turned / np.linalg.norm(turned, axis=0))
    eigenvalues = eigenvalues.copy()
    eigenvalues[active] = poles - np.diag(differences)
    order = np.argsort(eigenvalues, kind="stable")
    return eigenvalues[order], vectors[:, order]


def spectrum(rows: np.ndarray, start: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs of the scatter of centred ``rows``, added to those of ``start``."""
    eigenvalues, vectors = start or (np.zeros(rows.shape[1]), np.eye(rows.shape[1]))
    for row in rows:
        eigenvalues, vectors = rank_one_update(eigenvalues, vectors, row)
    return eigenvalues, vectors


def _combined(spectra: pd.DataFrame) -> pd.DataFrame:
    """One spectrum for several."""
    total = None
    for eigenvalues, vectors in zip(spectra["eigenvalues"], spectra["vectors"]):
        vectors = vectors.reshape(len(eigenvalues), -1)
        if total is None:
            total = eigenvalues, vectors
        else:
            total = spectrum((vectors * np.sqrt(np.maximum(eigenvalues, 0))).T, total)
    return pd.DataFrame({"part": spectra["part"][:1] // SPECTRA_PER_TASK, "eigenvalues": [total[0]],
                         "vectors": [total[1].ravel()]})


def _centred(x: pd.Series, n: int, sums: np.ndarray) -> np.ndarray:
    """Whole numbers n * x - sums, for one row each."""
    return n * np.stack(x.to_numpy()) - sums


def _eigenvectors(fit: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Approximate eigenvectors of the covariance of all rows ``x``."""
    def of_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        total = None
        for batch in batches:
            if len(batch):
                # As many rows as dimensions, with the same scatter.
                rows = np.linalg.qr(_centred(batch["x"], n, sums) / n, mode="r")
                total = spectrum(rows, total)
        if total:
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "eigenvalues": [total[0]],
                                "vectors": [total[1].ravel()]})

    spectra = stored(fit.mapInPandas(of_partition, SPECTRUM), "spectra")
    while spectra.count() > 1:
        spectra = stored(spectra.groupBy(F.floor(F.col("part") / SPECTRA_PER_TASK)).applyInPandas(_combined, SPECTRUM),
                         "spectra")
    vectors = np.array(spectra.first()["vectors"]).reshape(len(sums), -1)
    return np.linalg.qr(vectors)[0][:, ::-1]


def _covariance(fit: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of all rows ``x`` after projection on the columns of ``basis``."""
    size = basis.shape[1]

    def of_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                projected = _centred(batch["x"], n, sums) / n @ basis
                total += projected.T @ projected
        yield pd.DataFrame({"cell": np.arange(size * size), "value": total.ravel()})

    cells = fit.mapInPandas(of_partition, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    found = cells.toPandas().sort_values("cell")["value"].to_numpy()  # size * size numbers
    return found.reshape(size, size) / n


def usable(vector: str) -> Column:
    """Whether a vector has entries, all of them finite."""
    entries = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < LARGEST_ENTRY))
    return F.coalesce(entries & (F.size(vector) > 0), F.lit(False))


def whole_numbers(vector: str, scale: int = 64, shift: int = 1_000_000) -> Column:
    """Entries as whole numbers: scaled, rounded down and shifted."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + shift)


def fit_whitening(vectors: DataFrame, max_components: int = 16) -> Whitening | None:
    """Fit to the distinct whole-number vectors ``x``, which all have the same length.

    Components are ordered by falling eigenvalue.  Those without variance are left out; a table
    with fewer than two distinct vectors has none, and the result is None.
    """
    fit = stored(spread(vectors.select("x").distinct()), "distinct_vectors")
    sums = (fit.select(F.posexplode("x")).groupBy("pos").agg(F.count("*").alias("n"), F.sum("col").alias("total"))
            .orderBy("pos").collect())  # one row for each dimension
    if not sums or sums[0]["n"] < 2:
        return None
    n, sums = sums[0]["n"], np.array([r["total"] for r in sums])
    basis = _eigenvectors(fit, n, sums)
    eigenvalues, turn = np.linalg.eigh(_covariance(fit, n, sums, basis))
    variance = float(eigenvalues.sum())
    first = [i for i in np.argsort(-eigenvalues)[:max_components] if eigenvalues[i] > 1e-12 * variance]
    eigenvalues, components = eigenvalues[first], basis @ turn[:, first]
    whitened = _covariance(fit, n, sums, components / np.sqrt(eigenvalues))
    error = float(np.abs(whitened - np.eye(len(first))).max())
    return Whitening(n, sums, eigenvalues, components, variance, error)


def _squared_length(centred: np.ndarray) -> list[int]:
    """Exact sums of squares of whole numbers."""
    largest = int(np.abs(centred).max(initial=0))
    exact = centred if largest * largest * centred.shape[1] < 2**63 else centred.astype(object)
    return [int(s) for s in (exact * exact).sum(1)]


def whiten_embeddings(embeddings: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                      max_components: int = 16) -> tuple[DataFrame, Whitening | None]:
    """For every usable row ``vec_id``, ``deviation`` and ``whitened``, and the fitted whitening.

    ``whitened`` holds one number for each component; over the distinct vectors these have
    variance 1 and no correlation.  ``deviation`` is the exact sum of (n * x - sums)^2.  Rows whose
    vector is null, empty or holds null or non-finite entries are dropped, as are those of another
    length than most (of equally frequent lengths, the greatest counts).  Repeated rows are
    returned as often as they occur but fitted once.  Without variance there are no rows.
    """
    from decimal import Decimal

    rows = embeddings.where(usable(vector)).select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("v"))
    schema = "vec_id long, deviation decimal(38,0), whitened array<double>"
    sizes = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("v") == (sizes["size"] if sizes else 0)).select("vec_id", whole_numbers("v").alias("x"))
    model = fit_whitening(rows, max_components)
    if model is None:
        return embeddings.sparkSession.createDataFrame([], schema), None

    def whitened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                centred = _centred(batch["x"], model.n, model.sums)
                yield pd.DataFrame({"vec_id": batch["vec_id"],
                                    "deviation": [Decimal(s) for s in _squared_length(centred)],
                                    "whitened": list(centred / model.n @ model.projection)})

    return rows.mapInPandas(whitened, schema), model
