"""Linear support vector classifiers with squared hinge loss.

MLlib only supports the standard hinge loss, which is non-smooth and stalls its optimiser on data with many
duplicates: at C = 10 it stops 10% above the optimum even with a tolerance of 1e-5. The squared hinge is smooth, and
its gradient also bounds the optimality gap. Each pass aggregates the loss and gradient over cached blocks of rows.

The curvature along frequent features grows with the row count, and so does the number of passes plain L-BFGS needs.
Fits on many rows therefore build a preconditioner from the Hessian first, and finish with a step that minimises the
gradient norm. Both speed up convergence without changing the optimum.
"""

import logging
import math
import pickle
from collections import deque
from collections.abc import Callable, Generator, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel

from presslens.functions.vectors import DenseRows, Rows, SparseRows, as_matrix
from presslens.models.linear import LinearScorer
from presslens.models.training_set import MIN_ROWS_PER_TASK, TrainingSet
from presslens.operators.distribution import small_batches
from presslens.operators.task_sums import sum_arrays

TOLERANCE = 1e-3
REMEMBERED_STEPS = 30
# Preconditioning with the full diagonal would overcorrect co-occurring terms (Hsia, Chiang and Lin 2018).
DIAGONAL_SHARE = 0.1
# Approximate maximum size of a cached block. Larger blocks would need fresh memory allocations on every pass, both
# for the transfer to the worker and for intermediate results.
BLOCK_BYTES = 1 << 19

Block = tuple[Rows, np.ndarray, np.ndarray]
# Labels (-1 or 1), sample weights and the matrix's fields. Its class would be pickled by value with every block.
StoredBlock = tuple[np.ndarray | int, ...]
Preconditioner = Callable[[np.ndarray], np.ndarray]
# An optimiser yields candidate models, receives their objective and gradient, and returns the best model.
Optimizer = Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureMap:
    """Maps rows to a few hundred dense features, ``expand(rows) @ basis``. Recomputed on each pass for large inputs."""

    expand: Callable[[Rows], np.ndarray]
    basis: np.ndarray


@dataclass(frozen=True)
class _MappedRows:
    """The matrix ``expanded @ basis`` in factored form, which is cheaper than materialising the product."""

    expanded: np.ndarray
    basis: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return self.expanded @ (self.basis @ weights)

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        return row_weights @ self.expanded @ self.basis


def fit_svm(
    train: TrainingSet,
    c: float = 1.0,
    balanced: bool = False,
    tolerance: float = TOLERANCE,
) -> LinearScorer:
    """Minimise ``c`` times the total loss plus half the squared L2 norm of the weights. Scores are decision values.

    Training stops only once the relative optimality gap is within ``tolerance``.
    """
    return fit_svms(train, [c], balanced, tolerance)[0]


def fit_svms(
    train: TrainingSet,
    c_values: Sequence[float],
    balanced: bool = False,
    tolerance: float = TOLERANCE,
    features: FeatureMap | None = None,
) -> list[LinearScorer]:
    """Like :func:`fit_svm` for several values of C, sharing each pass over one cached copy of the data.

    If ``features`` is given, the weights apply to the mapped features instead of the input vectors.
    """
    if features:
        train = replace(train, width=features.basis.shape[1])
    if not train.is_learnable:
        return [LinearScorer.for_larger_class(train)] * len(c_values)
    is_tall = train.size > max(train.width, MIN_ROWS_PER_TASK)
    cached = _build_blocks(train, balanced)
    if features and not is_tall:
        cached = cached.map(_deserialize_block).map(
            lambda block: (*block[1:], features.expand(block[0]) @ features.basis)
        )
    # Map after persisting; otherwise PySpark would pipeline the map with the upstream steps and bypass the cache.
    blocks = cached.persist(StorageLevel.MEMORY_AND_DISK).map(_deserialize_block)
    if features and is_tall:
        blocks = blocks.map(
            lambda block: (
                _MappedRows(features.expand(block[0]), features.basis),
                *block[1:],
            )
        )

    try:
        # Skip preconditioning with few rows, where the curvature in most directions comes from the L2 penalty alone.
        make_preconditioner = (
            _build_preconditioner_factory(blocks, train.width, features)
            if is_tall
            else None
        )
        initial_params = np.zeros(train.width + 1)
        optimizers = {
            c: _minimise(
                initial_params,
                tolerance,
                make_preconditioner(c) if is_tall else np.copy,
                is_tall,
            )
            for c in c_values
        }
        models = _run_optimizers(optimizers, blocks)
        return [LinearScorer(models[c][:-1], float(models[c][-1])) for c in c_values]
    finally:
        cached.unpersist()


def _build_blocks(train: TrainingSet, balanced: bool) -> RDD[StoredBlock]:
    """Batch vectors with their labels and sample weights. Using an RDD avoids query planning on each pass."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices in np.array_split(
                np.arange(len(batch)),
                min(math.ceil(batch.nbytes / BLOCK_BYTES), len(batch)),
            ):
                yield pa.record_batch({"batch": [pickle.dumps(batch.take(indices))]})

    def to_stored_block(row: tuple) -> StoredBlock:
        batch = pickle.loads(row[0])
        fields = vars(as_matrix(batch["vector"])).values()
        return 2.0 * batch["isfake"].to_numpy() - 1, batch["weight"].to_numpy(), *fields

    with small_batches(train.rows.sparkSession):
        return (
            train.weighted(balanced)
            .mapInArrow(serialize_batches, "batch binary")
            .rdd.map(to_stored_block)
        )


def _deserialize_block(stored: StoredBlock) -> Block:
    labels, sample_weights, *fields = stored
    return (
        DenseRows(*fields) if len(fields) == 1 else SparseRows(*fields),
        labels,
        sample_weights,
    )


def _run_optimizers(
    optimizers: dict[float, Optimizer], blocks: RDD[Block]
) -> dict[float, np.ndarray]:
    """Return the fitted model for each value of C. All active optimisers share each pass over the data."""
    candidates = {c: next(optimizer) for c, optimizer in optimizers.items()}
    models = {}
    while candidates:
        losses = sum_arrays(
            blocks.mapPartitions(
                lambda partition: [
                    _losses_and_gradients(partition, list(candidates.values()))
                ]
            )
        )
        for (c, params), loss in zip(list(candidates.items()), losses):
            scaled = c * loss
            weights = np.append(params[:-1], 0)
            try:
                candidates[c] = optimizers[c].send(
                    (scaled[0] + _dot(weights, weights) / 2, scaled[1:] + weights)
                )
            except StopIteration as stop:
                models[c] = stop.value
                del candidates[c]
    return models


def _build_preconditioner_factory(
    blocks: RDD[Block], width: int, features: FeatureMap | None
) -> Callable[[float], Preconditioner]:
    """Return a function that builds the preconditioner for any value of C. Takes one pass over the data."""
    if features is None:
        partial_hessian = sum_arrays(
            blocks.mapPartitions(lambda partition: [_partial_hessian(partition, width)])
        )
        return lambda c: _build_preconditioner(partial_hessian, DIAGONAL_SHARE * c)
    basis = np.pad(features.basis, (0, 1))
    basis[-1, -1] = 1
    hessian = basis.T @ sum_arrays(blocks.map(_hessian)) @ basis
    return lambda c: np.linalg.inv(np.eye(len(hessian)) + c * hessian).dot


def _partial_hessian(blocks: Iterator[Block], width: int) -> np.ndarray:
    """Return the diagonal and the intercept row of the loss Hessian, assuming all rows violate the margin."""
    totals = np.zeros((2, width + 1))
    for rows, _, sample_weights in blocks:
        _accumulate_gradient(
            totals[0, :-1], replace(rows, values=rows.values**2), sample_weights
        )
        _accumulate_gradient(totals[1, :-1], rows, sample_weights)
        totals[:, -1] += sample_weights.sum()
    return 2 * totals


def _hessian(block: tuple[_MappedRows, np.ndarray, np.ndarray]) -> np.ndarray:
    """Like :func:`_partial_hessian`, but return a block's full Hessian, before the change of basis."""
    rows, _, sample_weights = block
    weighted = np.column_stack([rows.expanded, np.ones(len(sample_weights))])
    weighted *= np.sqrt(2 * sample_weights)[:, None]
    return weighted.T @ weighted


def _build_preconditioner(partial_hessian: np.ndarray, factor: float) -> Preconditioner:
    """Invert a Hessian approximation: a diagonal plus a rank-one term for the mean row, which shifts every score."""
    mean_row = partial_hessian[1] * math.sqrt(factor / partial_hessian[1, -1])
    diagonal = 1 + np.maximum(factor * partial_hessian[0] - mean_row**2, 0)
    scaled_mean = mean_row / diagonal
    # Invert the diagonal-plus-rank-one matrix with the Sherman-Morrison formula.
    correction = scaled_mean / (1 + _dot(scaled_mean, mean_row))
    return (
        lambda gradient: gradient / diagonal - _dot(scaled_mean, gradient) * correction
    )


def _losses_and_gradients(
    blocks: Iterator[Block], models: Sequence[np.ndarray]
) -> np.ndarray:
    """Return each model's loss, followed by its gradient with respect to the weights and the intercept."""
    totals = np.zeros((len(models), len(models[0]) + 1))
    for rows, labels, sample_weights in blocks:
        for model, total in zip(models, totals):
            hinge = np.maximum(1 - labels * (rows.dot(model[:-1]) + model[-1]), 0)
            multipliers = -2 * sample_weights * labels * hinge
            total[0] += _dot(sample_weights, hinge**2)
            _accumulate_gradient(total[1:-1], rows, multipliers)
            total[-1] += multipliers.sum()
    return totals


def _accumulate_gradient(
    total: np.ndarray, rows: Rows | _MappedRows, multipliers: np.ndarray
) -> None:
    """Add the weighted sum of the rows to ``total``. Most rows lie outside the margin and have a zero multiplier."""
    if isinstance(rows, SparseRows):
        active = np.flatnonzero(multipliers)
        rows = rows.take(active)
        # The fast path of np.add.at requires NumPy's canonical dtype instance, which unpickled arrays lack.
        np.add.at(
            total,
            rows.indices,
            (rows.values * multipliers[active].repeat(np.diff(rows.offsets))).view(
                float
            ),
        )
    else:
        total += rows.weighted_sum(multipliers)


def _minimise(
    params: np.ndarray,
    tolerance: float,
    precondition: Preconditioner,
    is_ill_conditioned: bool,
) -> Optimizer:
    """Run L-BFGS. Because of the L2 penalty, half the squared gradient norm bounds the optimality gap."""
    (objective, gradient), history, n_passes = (
        (yield params),
        deque(maxlen=REMEMBERED_STEPS),
        1,
    )
    while _dot(gradient, gradient) / 2 > tolerance * objective:
        if history and is_ill_conditioned:
            step, predicted_gradient = _min_gradient_step(gradient, history)
            if _dot(predicted_gradient, predicted_gradient) <= tolerance * objective:
                trial, n_passes = (yield params + step), n_passes + 1
                if _dot(trial[1], trial[1]) / 2 <= tolerance * trial[0]:
                    params, objective = params + step, trial[0]
                    break
        if history:
            step = -_apply_inverse_hessian(gradient, history, precondition)
        else:
            step = (
                -precondition(gradient)
                * objective
                / _dot(gradient, precondition(gradient))
            )
        while (trial := (yield params + step))[0] > objective + 1e-4 * _dot(
            gradient, step
        ):
            step, n_passes = step / 4, n_passes + 1
        if not trial[0] < objective:
            break
        history.append((step, trial[1] - gradient))
        params, (objective, gradient), n_passes = params + step, trial, n_passes + 1
    log.info("the objective is %.6g after %d passes", objective, n_passes)
    return params


def _min_gradient_step(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the linear combination of recent steps that minimises the predicted gradient norm, and that gradient.

    In high-curvature directions the gradient stays large long after the objective converges, so L-BFGS neglects it.
    """
    steps, gradient_deltas = map(np.array, zip(*history))
    gram = np.einsum("ik,jk->ij", gradient_deltas, gradient_deltas)
    norms = np.sqrt(gram.diagonal())
    scaled_gram = gram / np.outer(norms, norms)
    coefficients = (
        np.linalg.lstsq(
            scaled_gram, -np.einsum("ik,k", gradient_deltas, gradient) / norms
        )[0]
        / norms
    )
    return np.einsum("i,ik", coefficients, steps), gradient + np.einsum(
        "i,ik", coefficients, gradient_deltas
    )


def _apply_inverse_hessian(
    gradient: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
    precondition: Preconditioner,
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    direction = gradient.copy()
    curvatures = [_dot(*pair) for pair in history]
    alphas = []
    for (step, gradient_delta), curvature in zip(
        reversed(history), reversed(curvatures)
    ):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * gradient_delta
    direction = precondition(direction) * (
        curvatures[-1] / _dot(history[-1][1], precondition(history[-1][1]))
    )
    for (step, gradient_delta), curvature in zip(history, curvatures):
        direction += (alphas.pop() - _dot(gradient_delta, direction) / curvature) * step
    return direction


def _dot(one: np.ndarray, other: np.ndarray) -> float:
    """Compute a single-threaded dot product; BLAS threading overhead would outweigh the computation."""
    return float(np.einsum("i,i", one, other))
