"""Embedding whitening using shifted CholeskyQR (Fukaya et al., 2020).

Forming a covariance matrix squares the condition number, so its eigendecomposition loses half the significant digits
in low-variance directions. This module computes a QR factorisation of the centred rows X instead. Each pass sums the
Gram matrix of the current Q across all tasks, and a triangular solve with its Cholesky factor brings Q closer to
orthogonal. A small diagonal shift prevents the factorisation from breaking down. R is the product of the Cholesky
factors, and has the same singular values and right singular vectors as X.

Q is never materialised: each pass recomputes it from the rows as they are read. Only aggregates of ``dimension``
squared values are shuffled or collected, regardless of the row count.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.words import to_list_array
from hazecast.session import create_small_df

_EPSILON = np.finfo(float).eps
# Each shifted pass cuts the condition number by about five orders of magnitude, so this many cover double precision.
_MAX_PASSES = 4
# One factorisation gives orthogonality to working precision if the Gram matrix's condition number is at most this.
_CONDITION_NUMBER_THRESHOLD = 4
_ENTRIES_SCHEMA = "position int, origin double, offset double, loadings array<double>"
_SUMMARY_SCHEMA = "count long, variances array<double>, total_variance double"


class Whitening(NamedTuple):
    """A whitening model fitted on ``count`` vectors. ``components`` holds unit rows sorted by descending ``variances``.

    The mean is ``origin + offset``. The origin is one of the input vectors, so centring in two steps avoids precision
    loss when the vectors are far from zero. Variances are population variances (divided by ``count``), and
    ``total_variance`` covers all directions, including those not retained.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (
            (rows - self.origin - self.offset)
            @ self.components.T
            / np.sqrt(self.variances)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory. Vectors are comparable only if they were whitened by the same model."""
        entries = zip(
            range(len(self.origin)),
            self.origin,
            self.offset,
            self.components.T,
            strict=True,
        )
        create_small_df(spark, list(entries), _ENTRIES_SCHEMA).write.parquet(
            f"{path}/entries"
        )
        summary = create_small_df(
            spark, [(self.count, self.variances, self.total_variance)], _SUMMARY_SCHEMA
        )
        summary.write.parquet(f"{path}/summary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by ``save``. The round trip is bit-exact."""
        count, variances, total_variance = (
            spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{path}/summary").first()
        )
        entries = (
            spark.read.schema(_ENTRIES_SCHEMA)
            .parquet(f"{path}/entries")
            .toArrow()
            .sort_by("position")
        )
        origin = entries["origin"].to_numpy()
        offset = entries["offset"].to_numpy()
        loadings = (
            entries["loadings"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(origin), len(variances))
        )
        return cls(
            count,
            origin,
            offset,
            np.ascontiguousarray(loadings.T),
            np.array(variances, float),
            total_variance,
        )


def is_finite_vector(column: str) -> Column:
    """Return whether a vector is non-empty and all its elements are finite. Relies on Spark ordering NaN above infinity."""
    all_finite = F.forall(column, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce((F.size(column) > 0) & all_finite, F.lit(False))


def filter_valid_vectors(rows: DataFrame, column: str, dimension: int) -> DataFrame:
    """Return the rows whose vector is finite and has ``dimension`` elements."""
    return rows.filter(is_finite_vector(column) & (F.size(column) == dimension))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)


def _sum_over_blocks(
    vectors: DataFrame, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the flattened sum of ``block_fn`` over all row blocks, summing per partition and then element-wise in Spark."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.ravel(
            sum(
                (block_fn(_to_matrix(batch[0])) for batch in batches if batch.num_rows),
                0.0,
            )
        )
        yield pa.record_batch(
            {"cell": np.arange(len(partial_sum)), "value": partial_sum}
        )

    cell_sums = (
        vectors.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    return cell_sums.toArrow().sort_by("cell")["value"].to_numpy()


def solve_triangular(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Compute ``rows @ inv(factor)`` for an upper triangular ``factor`` by substitution."""
    # Reversing both axes makes the transposed factor upper triangular again, so LU decomposition leaves it unchanged.
    return np.linalg.solve(factor.T[::-1, ::-1], rows.T[::-1])[::-1].T


def _gram(
    rows: np.ndarray,
    origin: np.ndarray,
    offset: np.ndarray,
    factors: Sequence[np.ndarray],
) -> np.ndarray:
    q_block = np.ascontiguousarray(
        reduce(solve_triangular, factors, rows - origin - offset)
    )
    return q_block.T @ q_block


def _compute_r_factor(
    vectors: DataFrame, count: int, origin: np.ndarray, offset: np.ndarray
) -> np.ndarray:
    """Compute the R factor of the centred rows. The first pass is always shifted; later ones only if Q is nearly singular."""
    dimension, factors = len(origin), []
    for _ in range(_MAX_PASSES):
        gram = _sum_over_blocks(
            vectors, partial(_gram, origin=origin, offset=offset, factors=factors)
        ).reshape(dimension, dimension)
        min_eigenvalue, max_eigenvalue = np.linalg.eigvalsh(gram)[[0, -1]]
        if max_eigenvalue == 0:
            return gram
        # The shift from the paper, but with sqrt(count) because rounding errors mostly cancel in long sums.
        shift = (
            11
            * dimension
            * (np.sqrt(count) + dimension + 1)
            * _EPSILON
            * max_eigenvalue
        )
        is_shifted = not factors or min_eigenvalue < shift
        factors.append(
            np.linalg.cholesky(
                gram + is_shifted * shift * np.eye(dimension), upper=True
            )
        )
        if (
            not is_shifted
            and max_eigenvalue <= _CONDITION_NUMBER_THRESHOLD * min_eigenvalue
        ):
            break
    return reduce(np.matmul, reversed(factors))


def fit_whitening(
    rows: DataFrame, column: str = "embedding", components: int | None = None
) -> Whitening:
    """Fit a whitening model on the valid vectors in ``column``, keeping the top ``components`` (all by default).

    A vector is skipped if it is null or empty, has a null or non-finite element, or does not have the most common
    length (ties go to the longest). Duplicate rows are each counted. Zero-variance directions cannot be whitened and
    are dropped, so rank-deficient input yields fewer components, and empty input or identical vectors yield none.
    Directions with equal variance get an arbitrary orthonormal basis. Signs are chosen so that each component's
    largest-magnitude element is positive.
    """
    by_length = rows.filter(is_finite_vector(column)).groupBy(
        F.size(column).alias("length")
    )
    most_common = (
        by_length.agg(F.count("*").alias("n"), F.min(column))
        .orderBy(F.desc("n"), F.desc("length"))
        .first()
    )
    if most_common is None:
        return Whitening(
            0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0
        )
    dimension = most_common[0]
    count = most_common[1]
    origin = np.array(most_common[2], float)
    vectors = filter_valid_vectors(rows, column, dimension).select(
        F.col(column).cast("array<double>")
    )
    offset = (
        _sum_over_blocks(vectors, lambda block: (block - origin).sum(axis=0)) / count
    )

    _, singular_values, right_vectors = np.linalg.svd(
        _compute_r_factor(vectors, count, origin, offset)
    )
    rank = np.count_nonzero(
        singular_values
        > singular_values[0]
        * _EPSILON
        * (dimension + np.sqrt(count))
        * np.sqrt(dimension)
    )
    top_components = right_vectors[:rank][:components]
    signs = np.sign(
        top_components[
            np.arange(len(top_components)), np.abs(top_components).argmax(axis=1)
        ]
    )
    variances = singular_values**2 / count
    return Whitening(
        count,
        origin,
        offset,
        top_components * signs[:, None],
        variances[: len(top_components)],
        float(variances.sum()),
    )


def whiten(rows: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Return the rows with a valid vector, keeping all columns and adding or replacing ``whitened``.

    ``whitened`` is the centred vector projected onto each component and divided by that component's standard
    deviation. The rows need not be the ones the model was fitted on. No shuffle is required, and ids are not used, so
    they may be null or duplicated.
    """

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return to_list_array(
            np.arange(len(vectors) + 1) * len(model.variances),
            model.apply(_to_matrix(vectors)).ravel(),
        )

    # Marked non-deterministic only to stop Spark from evaluating the UDF again for a downstream filter.
    return filter_valid_vectors(rows, column, len(model.origin)).withColumn(
        "whitened", project.asNondeterministic()(F.col(column).cast("array<double>"))
    )


def identity_error(
    rows: DataFrame, model: Whitening, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity, or 0 if no rows are valid.

    This measures the model's accuracy on its training data, and drift on new data.
    """

    def compute_moments(block: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(block)), model.apply(block)])
        return augmented.T @ augmented

    num_components = len(model.variances)
    moment_sums = _sum_over_blocks(
        filter_valid_vectors(rows, column, len(model.origin)).select(
            F.col(column).cast("array<double>")
        ),
        compute_moments,
    )
    if len(moment_sums) <= 1:
        return 0.0
    moments = (
        moment_sums.reshape(num_components + 1, num_components + 1) / moment_sums[0]
    )
    return float(
        np.abs(
            moments[1:, 1:]
            - np.outer(moments[0, 1:], moments[0, 1:])
            - np.eye(num_components)
        ).max()
    )
