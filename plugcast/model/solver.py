"""Batched maximum a posteriori (MAP) estimation for the models of a single time series.

The trend has coefficients ``a = (offset, slope, slope changes...)`` and all other terms have
weights ``b``. For a fixed trend the optimal ``b`` is a ridge solution, so the solver takes
Gauss-Newton steps in ``a`` alone (variable projection; Golub and Pereyra, 1973). These converge slowly
for multiplicative models on noisy demand, so the solver finishes with Newton steps using the exact Hessian.

A *form* computes the cross products of three quantities: ``X``, the features after any trend scaling;
``e``, demand minus trend; and ``J``, the Jacobian of the prediction with respect to ``a``.
The trailing holiday columns are disjoint (they never share a day), so ``X'X`` is stored as its dense rows
plus the diagonal of the holiday block.

The matrices are so small that NumPy call overhead dominates, so many fits are batched, one per row of every
array. No reduction spans fits and no array shape depends on another fit, so each result is numerically
identical regardless of what else is in the batch.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from copy import copy
from functools import partial
from itertools import groupby
from typing import NamedTuple, Self

import numpy as np

from plugcast.model.design import DesignMatrix

# Prior scales of the trend's offset and slope and of the noise, relative to the maximum demand.
TREND_PRIOR_SCALE = 5.0
NOISE_PRIOR_SCALE = 0.5

# Without a lower bound on the noise variance, a perfectly fitted series has no finite mode.
_MIN_NOISE_VARIANCE = 1e-6
_MIN_PRIOR_VARIANCE = 1e-30
# Convergence threshold on the predicted log-posterior gain of a full step.
TOLERANCE = 1e-4
# Below this predicted gain the fit is near the mode, and a Newton step is tried first.
_NEARBY = 0.1
_MAX_STEPS = 2000
_MAX_HALVINGS = 20
_DAMPING = 1e-11
# Rows per block, sized to stay in CPU cache between weighting and multiplying. Must divide the chunk size.
_CACHED_HOURS = 256
# Number of bordered systems that fit in CPU cache along with their Cholesky factors.
_CACHED_SYSTEMS = 8
# Trends are padded to a multiple of this many coefficients, and active-set systems to a power of 2.
_TREND_PADDING = 32
_MIN_SYSTEM_SIZE = 8
# Below this batch size, solving lasso problems individually is faster.
_MIN_LASSO_BATCH_SIZE = 6


def hinge_basis(time: np.ndarray, knot_times: np.ndarray) -> np.ndarray:
    """Build the trend basis: an intercept column and one ``max(time - knot, 0)`` column per knot."""
    columns = np.ones((len(time), len(knot_times) + 1))
    np.maximum(time[:, None] - knot_times, 0, out=columns[:, 1:])
    return columns


def padded_size(knots: np.ndarray) -> int:
    """Return the padded number of trend coefficients for ``knots``. Padding coefficients stay 0."""
    return (len(knots) // _TREND_PADDING + 1) * _TREND_PADDING


class ModelForm:
    """Trend bases for trials with the same ``padded_size``. Fit ``i`` belongs to trial ``trials[i]``.

    ``levels`` and ``slopes`` have one row per trend basis column, holding its value at each knot and its
    slope after that knot.
    """

    def __init__(self, design: DesignMatrix, knots: Sequence[np.ndarray]):
        self.design = design
        self.knots = knots
        self.trials = np.arange(len(knots))
        self.size = padded_size(knots[0])
        self.slopes = np.triu(np.ones((self.size, self.size - 1)), -1)
        self.slopes[0] = 0
        self.levels = np.zeros((len(knots), *self.slopes.shape))
        for levels, trial_knots in zip(self.levels, knots):
            levels[: len(trial_knots) + 1, : len(trial_knots)] = hinge_basis(
                trial_knots * design.tick, trial_knots * design.tick
            ).T

    def take(self, fits: np.ndarray) -> Self:
        """Return a shallow copy restricted to the given fit indices, which may repeat."""
        subset = copy(self)
        subset.trials = self.trials[fits]
        return subset

    def _trend_products(self, sums: np.ndarray) -> np.ndarray:
        """Build the w-weighted trend Gram matrix from the sums of w, w h and w h^2 for each hinge h."""
        # The product of two hinges is h^2 + h * (distance between their knots), for the later hinge h.
        upper = np.zeros((len(sums), self.size, self.size))
        upper[:, 0, 0] = sums[:, 0]
        upper[:, :, 1:] = (
            self.levels[self.trials] * sums[:, None, 1::2]
            + self.slopes * sums[:, None, 2::2]
        )
        _diagonal_view(upper)[:] /= 2
        return upper + upper.mT


class AdditiveForm(ModelForm):
    """The model ``trend + terms`` with a linear trend. Cross products are constant across iterations."""

    def __init__(self, design: DesignMatrix, knots: Sequence[np.ndarray]):
        super().__init__(design, knots)
        sums = np.zeros((len(knots), 2 * self.size - 1, 1, design.width))
        for trial_knots, moments in zip(knots, sums):
            design.sum_moments(trial_knots, (0,), moments[: 2 * len(trial_knots) + 1])
        self.jz = np.concatenate([sums[:, :1, 0], sums[:, 1::2, 0]], axis=1)
        self.jj = self._trend_products(sums[:, :, 0, 0])
        self.xx = _rows_and_diagonal(design.gram[1:-1, 1:-1], design)

    def terms(self, a):
        """Return the dense rows and holiday diagonal of ``X'X``, followed by ``X'e`` and ``e'e``."""
        jz = self.jz[self.trials]
        jj = self.jj[self.trials]
        ze = self.design.gram[-1] - _batch_matvec(jz.mT, a)
        return (
            *self.xx,
            ze[:, 1:-1],
            ze[:, -1] - np.vecdot(a, jz[:, :, -1] - _batch_matvec(jj, a)),
        )

    def tangent(self, a, b):
        """Return the Jacobian products ``J'J``, ``J'X`` and ``J'e``."""
        jz = self.jz[self.trials]
        jj = self.jj[self.trials]
        return jj, jz[:, :, 1:-1], jz[:, :, -1] - _batch_matvec(jj, a)


class MultiplicativeForm(ModelForm):
    """The model ``trend * (1 + terms)`` with a linear trend. Iteration cost is independent of history length.

    A squared holiday indicator equals its product with the intercept, so ``moments`` needs no rows
    for the disjoint holidays.
    """

    def __init__(self, design: DesignMatrix, knots: Sequence[np.ndarray]):
        super().__init__(design, knots)
        rows = (*range(design.n_dense), design.width - 1)
        offsets = np.cumsum([2 * len(trial_knots) + 1 for trial_knots in knots])
        self.moments = np.split(
            np.empty((offsets[-1], len(rows), design.width)), offsets[:-1]
        )
        self.hinge_yz = np.zeros((len(knots), self.size, design.width))
        self.holidays = []
        for trial_knots, moments, hinge_yz in zip(knots, self.moments, self.hinge_yz):
            design.sum_moments(trial_knots, rows, moments)
            hinge_yz[0], hinge_yz[1 : len(trial_knots) + 1] = (
                moments[0, -1],
                moments[1::2, -1],
            )
            # Store the holiday columns contiguously so one matrix product covers all knots.
            self.holidays.append(
                moments[:, :-1, design.n_dense : -1].swapaxes(0, 1).copy()
            )
        self._later_pairs = [
            moments[3:].reshape(-1, 2, moments[0].size) for moments in self.moments
        ]

    def terms(self, a):
        deltas, totals = a[:, 1:], self.moments[0][0]
        coefs = np.empty((len(a), 2 * self.size - 1))
        coefs[:, 0] = a[:, 0] ** 2
        coefs[:, 1::2] = 2 * deltas * _batch_matvec(self.levels[self.trials].mT, a)
        coefs[:, 2::2] = deltas * (2 * deltas.cumsum(1) - deltas)
        # All trials have a knot at hour 0. Most later slope changes are 0, so their moments can be skipped.
        zz = (coefs[:, None, :3] @ self.moments[0][:3].reshape(3, -1))[:, 0]
        fits, changepoints = a[:, 2:].nonzero()
        active_coefs = coefs[:, 3:].reshape(len(a), -1, 2)[fits, changepoints]
        trials, sums = self.trials.tolist(), [*zz]
        for fit, changepoint, coef_pair in zip(
            fits.tolist(), changepoints.tolist(), active_coefs
        ):
            sums[fit] += coef_pair.dot(self._later_pairs[trials[fit]][changepoint])
        zz = zz.reshape(-1, *totals.shape)
        yz = _batch_matvec(self.hinge_yz[self.trials].mT, a)
        xx = zz[:, 1:-1, 1:-1], zz[:, 0, self.design.n_dense : -1]
        return (
            *xx,
            (yz - zz[:, 0])[:, 1:-1],
            totals[-1, -1] - 2 * yz[:, 0] + zz[:, 0, 0],
        )

    def tangent(self, a, b):
        n_dense = self.design.n_dense
        width = self.design.width
        factor = np.zeros((len(a), width))
        factor[:, 0], factor[:, 1:-1] = 1, b
        coefs, block = self._column_shares(a), slice(0)
        jz = np.zeros((len(a), self.size, width))
        sums = np.zeros((len(a), 2 * self.size - 1, 1))
        # Group fits by trial to read its moments once and use the products while they are in CPU cache.
        for trial, fits in groupby(self.trials.tolist()):
            block = slice(block.stop, block.stop + len(list(fits)))
            weights = factor[block]
            moments = self.moments[trial]
            holidays = self.holidays[trial]
            n_moments = len(moments)
            n_cols = len(self.knots[trial]) + 1
            scaled = np.zeros((len(weights), n_moments, width))
            scaled[..., :n_dense] = weights.dot(moments.reshape(-1, width).T).reshape(
                len(weights), n_moments, -1
            )[..., :-1]
            dense_cross = (
                weights[:, :n_dense] @ holidays.reshape(n_dense, -1)
            ).reshape(len(weights), *holidays[0].shape)
            scaled[..., n_dense:-1] = (
                dense_cross + weights[:, None, n_dense:-1] * holidays[0]
            )
            np.matmul(coefs[block, :n_cols, :n_moments], scaled, out=jz[block, :n_cols])
            np.matmul(scaled, weights[..., None], out=sums[block, :n_moments])
        jj = self._trend_products(sums[..., 0])
        return (
            jj,
            jz[:, :, 1:-1],
            _batch_matvec(self.hinge_yz[self.trials], factor) - jz[:, :, 0],
        )

    def _column_shares(self, a: np.ndarray) -> np.ndarray:
        """Express the trend times each basis column as coefficients of 1, each hinge and its square."""
        levels = self.levels[self.trials]
        coefs = np.zeros((len(a), self.size, 2 * self.size - 1))
        knot = np.arange(1, self.size)
        coefs[:, 0, 0] = a[:, 0]
        # Most slope changes are 0 and contribute nothing.
        fits, changepoints = a[:, 1:].nonzero()
        deltas = a[fits, changepoints + 1, None]
        coefs[fits, :, 2 * changepoints + 1] = levels[fits, :, changepoints] * deltas
        coefs[fits, :, 2 * changepoints + 2] = self.slopes.T[changepoints] * deltas
        coefs[:, knot, 2 * knot - 1], coefs[:, knot, 2 * knot] = _batch_matvec(
            levels.mT, a
        ), a[:, 1:].cumsum(1)
        return coefs

    def exact_cross(self, jx, fits, indices):
        """Return selected rows of the mixed Hessian of half the squared error. ``J'X`` omits the residual term."""
        return 2 * jx[fits, indices] - self.hinge_yz[self.trials[fits], indices, 1:-1]


class GeneralForm(ModelForm):
    """The general case: a logistic trend bounded by ``cap``, or one that multiplies only the ``scaled`` terms.

    Only the cross products of unscaled terms are constant, so every iteration scans the hourly data. Each
    trend basis column is linear between adjacent knots, so two sums per segment cover all columns.
    """

    def __init__(
        self,
        design: DesignMatrix,
        knots: Sequence[np.ndarray],
        cap: float | None,
        scaled: np.ndarray,
    ):
        super().__init__(design, knots)
        self.cap, self.scaled = cap, scaled
        self._latest_pass: dict[tuple[int, bytes], list[tuple]] = {}

    def terms(self, a):
        compute_terms = self._scaled_terms if self.scaled.all() else self._mixed_terms
        return map(np.array, zip(*map(compute_terms, self.trials, a)))

    def tangent(self, a, b):
        return map(np.array, zip(*map(self._tangent, self.trials, a, b)))

    def _passes(self, trial, a):
        """Return ``_trend_by_chunk``, caching the latest result because the next step starts from that trend."""
        if not self.design.is_kept:
            return self._trend_by_chunk(trial, a)
        key = trial, a.tobytes()
        if key not in self._latest_pass:
            self._latest_pass.clear()
            self._latest_pass[key] = [*self._trend_by_chunk(trial, a)]
        return self._latest_pass[key]

    def _trend_by_chunk(self, trial, a):
        """Yield each chunk's segment boundaries, elapsed time within each segment, trend and ``z``."""
        knot_times = self.knots[trial] * self.design.tick
        levels = (a @ self.levels[trial])[: len(knot_times)]
        slopes = a[1 : len(knot_times) + 1].cumsum()
        for time, z in self.design.chunks():
            edges = np.append(time.searchsorted(knot_times), len(time))
            lengths = edges[1:] - edges[:-1]
            elapsed = time - knot_times.repeat(lengths)
            linear = levels.repeat(lengths) + slopes.repeat(lengths) * elapsed
            yield edges.tolist(), elapsed, (
                self.cap * (1 + np.tanh(linear / 2)) / 2 if self.cap else linear
            ), z

    def _scaled_terms(self, trial, a):
        n_dense = self.design.n_dense
        holidays = self.design.holiday_columns(_CACHED_HOURS)
        zz = np.zeros((n_dense, self.design.width))
        dense_gram = 0
        ze = 0
        ee = 0
        block_idx = 0
        for _, _, trend, z in self._passes(trial, a):
            e, squares = z[:, -1] - trend, trend * trend
            for block in (
                slice(start, start + _CACHED_HOURS)
                for start in range(0, len(z), _CACHED_HOURS)
            ):
                weighted = np.einsum("h,hc->hc", squares[block], z[block, :n_dense]).T
                dense_gram += weighted[1:] @ z[block, 1:n_dense]
                if block_idx in holidays:
                    zz[:, holidays[block_idx]] += (
                        weighted @ z[block, holidays[block_idx]]
                    )
                block_idx += 1
            ze, ee = ze + (trend * e) @ z, ee + e @ e
        zz[1:, 1:n_dense] = dense_gram
        return zz[1:, 1:-1], zz[0, n_dense:-1], ze[1:-1], ee

    def _mixed_terms(self, trial, a):
        (scaled,), z_cross, varying_gram = self.scaled.nonzero(), 0, 0
        for _, _, trend, z in self._passes(trial, a):
            varying = z.T[np.append(scaled + 1, -1)]
            varying[:-1] *= trend
            varying[-1] -= trend
            z_cross = z_cross + varying @ z
            varying_gram = varying_gram + varying @ varying.T
        z_cross[:, scaled + 1] = varying_gram[:, :-1]
        xx = self.design.gram[1:-1, 1:-1].copy()
        xx[scaled], xx[:, scaled] = z_cross[:-1, 1:-1], z_cross[:-1, 1:-1].T
        return (
            *_rows_and_diagonal(xx, self.design),
            z_cross[-1, 1:-1],
            varying_gram[-1, -1],
        )

    def _tangent(self, trial, a, b):
        n_segments = self.size - 1
        width = self.design.width
        sums = np.zeros((n_segments, 4, width))
        squares = np.zeros((n_segments, 2, 2))
        for edges, elapsed, trend, z in self._passes(trial, a):
            weights = np.empty((4, len(z)))
            weights[0] = trend * (1 - trend / self.cap) if self.cap else 1
            if self.scaled.any():
                weights[0] *= 1 + z[:, 1:-1] @ (b * self.scaled)
            weights[1] = weights[0] * elapsed
            weights[2:] = weights[:2] * trend
            nonempty = [i for i in range(len(edges) - 1) if edges[i] < edges[i + 1]]
            sums[nonempty] += [
                weights[:, edges[i] : edges[i + 1]] @ z[edges[i] : edges[i + 1]]
                for i in nonempty
            ]
            squares[nonempty] += np.add.reduceat(
                weights[:2, None] * weights[:2], np.take(edges, nonempty), -1
            ).T
        segment_coefs = np.stack([self.levels[trial].T, self.slopes.T], axis=1)
        columns = segment_coefs.reshape(-1, len(a)).T
        jz, jz_scaled = (
            columns @ half.reshape(-1, width) for half in (sums[:, :2], sums[:, 2:])
        )
        jj = columns @ (squares @ segment_coefs).reshape(-1, len(a))
        return (
            jj,
            np.where(self.scaled, jz_scaled[:, 1:-1], jz[:, 1:-1]),
            jz[:, -1] - jz_scaled[:, 0],
        )


def _rows_and_diagonal(
    xx: np.ndarray, design: DesignMatrix
) -> tuple[np.ndarray, np.ndarray]:
    return xx[: design.n_dense - 1], xx.diagonal()[design.n_dense - 1 :]


class Ridge(NamedTuple):
    """The ridge system of each fit: ``X'X`` with penalties added to its diagonal.

    The diagonal block of disjoint holidays is eliminated by division. Only its Schur complement, ``rest``,
    needs a dense solve, whose cost is cubic in the matrix size.
    """

    diagonal: np.ndarray
    shares: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(
        cls, rows: np.ndarray, diagonal: np.ndarray, penalties: np.ndarray
    ) -> "Ridge":
        size = rows.shape[-2]
        diagonal = diagonal + penalties[:, size:]
        multipliers = np.divide(rows[..., size:].mT, diagonal[..., None], order="C")
        schur = rows[..., size:] @ multipliers
        np.subtract(rows[..., :size], schur, out=schur)
        _diagonal_view(schur)[:] += penalties[:, :size]
        return cls(diagonal, multipliers, schur)

    def take(self, fits: np.ndarray) -> "Ridge":
        return Ridge(*[field[fits] for field in self])

    def solve(self, xe: np.ndarray) -> np.ndarray:
        size = self.rest.shape[1]
        holiday_xe = xe[:, size:, None]
        b = np.linalg.solve(self.rest, xe[:, :size, None] - self.shares.mT @ holiday_xe)
        return np.concatenate(
            [b, holiday_xe / self.diagonal[..., None] - self.shares @ b], axis=1
        )[..., 0]

    def explained(self, cross: np.ndarray) -> np.ndarray:
        """Compute ``cross @ inverse(R) @ cross'``, where ``R`` is this ridge matrix."""
        size = self.rest.shape[1]
        holiday_cross = cross[:, :, size:]
        holiday_term = holiday_cross @ np.divide(
            holiday_cross.mT, self.diagonal[..., None], order="C"
        )
        return holiday_term + _inverse_quadratic_form(
            self.rest, cross[:, :, :size] - holiday_cross @ self.shares
        )


class Point(NamedTuple):
    """Solver state: a trend with its optimal weights and noise variance, with one row per fit if batched.

    ``cost`` is the negative log posterior.
    """

    cost: np.ndarray
    trend: np.ndarray
    weights: np.ndarray
    squared_error: np.ndarray
    noise: np.ndarray
    converged: np.ndarray

    def take(self, fits: np.ndarray | int) -> "Point":
        return Point(*[field[fits] for field in self])


def posterior_modes(
    form: AdditiveForm | MultiplicativeForm | GeneralForm,
    prior_variances: np.ndarray,
    changepoint_scales: np.ndarray,
    initial_trends: np.ndarray,
    initial_noise: np.ndarray,
    tolerance: float = TOLERANCE,
) -> Point:
    """Find the nearest posterior mode for each fit, starting from its initial trend and noise variance.

    The weights have normal priors with ``prior_variances``, and the slope changes have a Laplace prior. A fit
    is marked ``converged`` only if both its last gain and the next step's predicted gain are negligible.
    """
    n_hours = form.design.n_rows
    precisions = 1 / np.maximum(prior_variances, _MIN_PRIOR_VARIANCE)
    is_changepoint = np.arange(form.size) >= 2
    trend_prior = ~is_changepoint / TREND_PRIOR_SCALE**2
    l1_penalties = is_changepoint / changepoint_scales[:, None]

    def evaluate(
        fits: np.ndarray, a: np.ndarray, current_noise: np.ndarray
    ) -> tuple[Point, Ridge]:
        *xx, xe, ee = form.take(fits).terms(a)
        precision = precisions[fits]
        ridge = Ridge.of(*xx, current_noise[:, None] * precision)
        b = ridge.solve(xe)
        l2_penalty = np.vecdot(precision, b * b)
        error = np.maximum(ee - np.vecdot(b, xe) - current_noise * l2_penalty, 0.0)
        noise = (
            2
            * error
            / (n_hours + np.sqrt(n_hours**2 + 4 * error / NOISE_PRIOR_SCALE**2))
        )
        noise = np.maximum(noise, _MIN_NOISE_VARIANCE)
        squares = (
            error / noise
            + noise / NOISE_PRIOR_SCALE**2
            + l2_penalty
            + np.vecdot(a, trend_prior * a)
        )
        cost = (n_hours * np.log(noise) + squares) / 2 + np.vecdot(
            l1_penalties[fits], np.abs(a)
        )
        return Point(cost, a, b, error, noise, np.zeros(len(a), bool)), ridge

    running = np.arange(len(initial_trends))
    gains = np.full(len(initial_trends), math.inf)
    best, ridge = evaluate(running, initial_trends.copy(), initial_noise)
    for _ in range(_MAX_STEPS):
        point = best.take(running)
        l1_penalty = l1_penalties[running]
        a, noise, running_form = point.trend, point.noise, form.take(running)
        jj, jx, je = running_form.tangent(a, point.weights)
        hessian = (jj * (1 + _DAMPING) - ridge.explained(jx)) / noise[:, None, None]
        rhs = (je - _batch_matvec(jx, point.weights)) / noise[:, None] + _batch_matvec(
            hessian, a
        )
        _diagonal_view(hessian)[:] += trend_prior
        target, solved = _solve_lasso_batch(hessian, rhs, l1_penalty, a)
        step = target - a
        predicted_gain = np.vecdot(step, rhs - _batch_matvec(hessian, a + step / 2))
        predicted_gain += np.vecdot(l1_penalty, np.abs(a) - np.abs(target))
        best.converged[running] = (
            solved & (predicted_gain < tolerance) & (gains < math.sqrt(tolerance))
        )
        is_unfinished = ~best.converged[running] & (gains != 0)
        (unfinished,) = is_unfinished.nonzero()
        if not len(unfinished):
            break

        updates = step.copy()
        halvings = np.zeros(len(a), int)
        if isinstance(form, MultiplicativeForm):
            near_mode = (
                is_unfinished
                & (predicted_gain < _NEARBY)
                & _same_changepoint_signs(a, target)
            )
            if near_mode.any():
                free = ((a != 0) | ~is_changepoint) & near_mode[:, None]
                neg_gradient = _batch_matvec(hessian, step)
                hessian_blocks = ridge, jj, partial(running_form.exact_cross, jx)
                newton, usable = _newton_steps(
                    point, free, *hessian_blocks, trend_prior, neg_gradient
                )
                updates[usable], halvings[usable] = newton[usable], -1
        pending = unfinished
        while len(pending):
            candidate, candidate_ridge = evaluate(
                running[pending], (a + updates)[pending], noise[pending]
            )
            accepted = candidate.cost < point.cost[pending]
            improved = pending[accepted]
            pending = pending[~accepted]
            if len(pending):
                candidate = candidate.take(accepted)
                candidate_ridge = candidate_ridge.take(accepted)
                halvings = halvings + 1
                pending = pending[halvings[pending] < _MAX_HALVINGS]
                updates = step / 2 ** halvings[:, None]
            _assign_rows(best, running[improved], candidate)
            if len(improved) == len(running):
                ridge = candidate_ridge
            else:
                _assign_rows(ridge, improved, candidate_ridge)
        if len(unfinished) < len(running):
            ridge = ridge.take(unfinished)
        running, gains = (
            running[unfinished],
            (point.cost - best.cost[running])[unfinished],
        )
    return best


def _assign_rows(
    fields: Sequence[np.ndarray], fits: np.ndarray, new_fields: Sequence[np.ndarray]
) -> None:
    for field, values in zip(fields, new_fields):
        field[fits] = values


def _batch_matvec(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (matrices @ vectors[..., None])[..., 0]


def _diagonal_view(matrices: np.ndarray) -> np.ndarray:
    """Return a writable view of each matrix's diagonal."""
    diagonals = matrices.diagonal(0, 1, 2)
    diagonals.flags.writeable = True
    return diagonals


def _inverse_quadratic_form(ridge: np.ndarray, cross: np.ndarray) -> np.ndarray:
    """Compute ``cross @ inverse(ridge) @ cross'``.

    NumPy has no triangular solve, so ``ridge`` is bordered with ``cross`` and a diagonal large enough to keep
    it positive definite. The Cholesky factor then contains that solve's result, faster than a general solve.
    """
    n_systems, n_rows, size = cross.shape
    bordered = np.zeros((min(n_systems, _CACHED_SYSTEMS), size + n_rows, size + n_rows))
    _diagonal_view(bordered)[:, size:] = 1e100
    result = np.empty((n_systems, n_rows, n_rows))
    # For a perfectly fitted series, rounding error can leave the ridge matrix not quite positive definite.
    with suppress(np.linalg.LinAlgError):
        for start in range(0, n_systems, _CACHED_SYSTEMS):
            block, buffer = (
                slice(start, start + _CACHED_SYSTEMS),
                bordered[: n_systems - start],
            )
            buffer[:, :size, :size], buffer[:, :size, size:] = (
                ridge[block],
                cross[block].mT,
            )
            factor = np.linalg.cholesky(buffer.mT)[:, size:, :size]
            np.matmul(factor, factor.mT, out=result[block])
        return result
    if n_systems > 1:
        return np.concatenate(
            [*map(_inverse_quadratic_form, ridge[:, None], cross[:, None])]
        )
    return cross @ np.linalg.solve(ridge, cross.mT)


def _iter_system_batches(
    active: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket fits by system size, yielding fit indices, padded ``active`` indices and a validity mask."""
    counts = active.sum(1)
    order = (~active).argsort(1, kind="stable")
    prev_size = 0
    size = _MIN_SYSTEM_SIZE
    max_count = max(counts.tolist())
    while prev_size < max_count:
        (fits,) = ((prev_size < counts) & (counts <= size)).nonzero()
        if len(fits):
            indices = order[fits, :size]
            yield fits[:, None], indices, active[fits[:, None], indices]
        prev_size, size = size, 2 * size


def _pad_with_identity(systems: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Overwrite the rows and columns outside the ``valid`` mask with those of the identity matrix."""
    systems *= valid[:, :, None] & valid[:, None]
    _diagonal_view(systems)[~valid] = 1
    return systems


def _same_changepoint_signs(a: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Check whether two trends have the same active changepoints with the same signs."""
    return (np.sign(a[:, 2:]) == np.sign(other[:, 2:])).all(1)


def _newton_steps(
    point: Point,
    free: np.ndarray,
    ridge: Ridge,
    jj: np.ndarray,
    cross: Callable[[np.ndarray, np.ndarray], np.ndarray],
    prior: np.ndarray,
    neg_gradient: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return Newton steps in the ``free`` coefficients and a mask of usable ones (convex cost, no sign change)."""
    steps = np.zeros(neg_gradient.shape)
    convex = np.zeros(len(neg_gradient), bool)
    for fits, indices, valid in _iter_system_batches(free):
        flat_fits = fits[:, 0]
        explained = ridge.take(flat_fits).explained(cross(fits, indices))
        free_jj = jj[fits[:, None], indices[:, :, None], indices[:, None]]
        hessian = (free_jj - explained) / point.noise[flat_fits, None, None]
        _diagonal_view(hessian)[:] += prior[indices]
        eigvals, eigvecs = np.linalg.eigh(_pad_with_identity(hessian, valid))
        convex[flat_fits] = eigvals[:, 0] > 0
        eigen_step = _batch_matvec(
            eigvecs.mT, neg_gradient[fits, indices] * valid
        ) / np.where(convex[fits], eigvals, np.inf)
        steps[fits, indices] = _batch_matvec(eigvecs, eigen_step) * valid
    # Reject large steps, which can overshoot the mode's neighbourhood where the cost is nearly flat.
    return steps, convex & (
        np.vecdot(steps, neg_gradient) < 1
    ) & _same_changepoint_signs(point.trend, point.trend + steps)


def _solve_active_set(
    systems: np.ndarray, rhs: np.ndarray, active: np.ndarray
) -> np.ndarray:
    """Solve each system for its ``active`` variables, holding the others at 0."""
    solutions = np.zeros(rhs.shape)
    counts = active.sum(1)
    for count in set(counts.tolist()):
        (fits,) = (counts == count).nonzero()
        indices = active[fits].nonzero()[1].reshape(-1, count)
        submatrices = systems[
            fits[:, None, None], indices[:, :, None], indices[:, None]
        ]
        selector = fits[:, None], indices
        solutions[selector] = np.linalg.solve(submatrices, rhs[selector][..., None])[
            ..., 0
        ]
    return solutions


def _solve_lasso_batch(
    hessian: np.ndarray, rhs: np.ndarray, penalty: np.ndarray, x: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve each fit's lasso, matching ``_solve_lasso`` exactly. Steps are vectorised while enough fits remain."""
    solutions, solved, running = (
        np.empty(x.shape),
        np.ones(len(x), bool),
        np.arange(len(x)),
    )
    sign, steps_left = np.sign(x * penalty), 10 * x.shape[1]
    while len(running) >= _MIN_LASSO_BATCH_SIZE and steps_left:
        active = np.logical_or(sign, penalty == 0)
        target = _solve_active_set(hessian, rhs - penalty * sign, active)
        crossing = target * sign < 0
        neg_gradient = rhs - _batch_matvec(hessian, target)
        blocked = crossing.any(1)
        violation = np.where(active, 0, np.abs(neg_gradient) - penalty)
        entering = np.arange(len(x)), violation.argmax(1)
        should_activate = (violation > 1e-6 * penalty)[entering] & ~blocked
        sign[entering] += np.sign(neg_gradient[entering]) * should_activate
        # Truncate any step that would flip a sign at the first zero crossing.
        step_sizes = np.divide(
            x, x - target, out=np.full(x.shape, np.inf), where=crossing
        )[blocked]
        target[blocked] = (
            x[blocked] + step_sizes.min(1, keepdims=True) * (target - x)[blocked]
        )
        leaving = blocked, step_sizes.argmin(1)
        target[leaving] = sign[leaving] = 0
        solutions[running], unfinished, steps_left = (
            target,
            should_activate | blocked,
            steps_left - 1,
        )
        running, hessian, rhs, penalty, x, sign = (
            array[unfinished]
            for array in (running, hessian, rhs, penalty, target, sign)
        )
    for fit, *problem in zip(running, hessian, rhs, penalty, x, sign):
        solutions[fit], solved[fit] = _solve_lasso(*problem, steps_left)
    return solutions, solved


def _solve_lasso(
    hessian: np.ndarray,
    rhs: np.ndarray,
    penalty: np.ndarray,
    x: np.ndarray,
    sign: np.ndarray,
    max_steps: int,
) -> tuple[np.ndarray, bool]:
    """Minimise ``x'Hx/2 - rhs'x + penalty'|x|`` starting at ``x``; return the solution and a convergence flag.

    Uses the active-set method of Lee, Battle, Raina and Ng, "Efficient sparse coding algorithms" (2006).
    """
    unpenalised = penalty == 0
    for _ in range(max_steps):
        (active,) = (sign + unpenalised).nonzero()
        target = np.zeros(len(x))
        system = hessian.take(active, 0).take(active, 1)
        target[active] = np.linalg.solve(system, (rhs - penalty * sign)[active])
        (crossing,) = (target * sign < 0).nonzero()
        if len(crossing):
            step_sizes = x[crossing] / (x[crossing] - target[crossing])
            leaving = crossing[step_sizes.argmin()]
            x = x + step_sizes.min() * (target - x)
            x[leaving] = sign[leaving] = 0
            continue
        x = target
        neg_gradient = rhs - hessian @ x
        violation = np.abs(neg_gradient) - penalty
        violation[active] = 0
        entering = violation.argmax()
        if violation[entering] <= 1e-6 * penalty[entering]:
            return x, True
        sign[entering] = np.sign(neg_gradient[entering])
    return x, False
