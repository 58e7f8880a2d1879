"""Design matrix for a single series, and the sufficient statistics used to fit its models."""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from plugcast.functions.hours import DAY_HOURS
from plugcast.model.spec import ModelSpec

_MAX_BLOCKS = 512
_CHUNK_ROWS = 4096
_CACHE_CELLS = 2**14
# Matrices with up to this many cells (enough for at least four years) are built once and cached.
_KEPT_CELLS = 2**22
# A day's Fourier term is the product of its values at a multiple of this many days and at the remainder.
_HARMONIC_STRIDE = 32


def pack_day_array(day_array: str) -> Column:
    """Pack a day array for ``PackedHourlyArray``, storing a constant day (e.g. a gap) as a single value."""
    values = F.expr(day_array).cast("array<double>")
    return F.when(
        F.array_min(values) == F.array_max(values), F.slice(values, 1, 1)
    ).otherwise(values)


class PackedHourlyArray:
    """Indexed access to the first ``n_rows`` hours of ``pack_day_array`` output, without fully unpacking it."""

    def __init__(self, days: pa.ChunkedArray, n_rows: int):
        arrays = days.combine_chunks()
        lengths = arrays.value_lengths().to_numpy()
        self._starts = lengths.cumsum() - lengths
        self._varies = lengths > 1
        self.values = arrays.flatten().to_numpy()[
            : self._places(*divmod(n_rows - 1, DAY_HOURS)) + 1
        ]
        if not np.isfinite(self.values).all():
            raise ValueError("the history holds values that are not finite")
        run_lengths = np.repeat(DAY_HOURS // lengths, lengths)[: len(self.values)]
        run_lengths[-1] -= run_lengths.sum() - n_rows
        is_constant = self.values.min() == self.values.max()
        self.mean = (
            self.values[0] if is_constant else run_lengths @ self.values / n_rows
        )
        self.squares = run_lengths @ (self.values - self.mean) ** 2

    def at(self, day: np.ndarray, hour: np.ndarray) -> np.ndarray:
        """Look up values by day and hour. Indices past the end return the last value."""
        return self.values.take(self._places(day, hour), mode="clip")

    def _places(self, day, hour):
        return self._starts[day] + self._varies[day] * hour


class DesignMatrix:
    """Design matrix for the ``n_rows`` hours that fall in the first ``span`` hours of date-sorted ``days``.

    Each hour has a row ``z = (1, Fourier terms, regressors, holiday indicators, y)``, with ``y`` scaled by
    its maximum absolute value, and a time ``t`` from 0 to 1. The indicators after the first ``n_dense``
    columns are mutually exclusive. Very long histories are built in chunks and gaps need only a few
    values per day, so even a history that spans centuries because of a mistyped year fits in memory.
    """

    def __init__(self, days: pa.Table, span: int, spec: ModelSpec):
        if span < 1:
            raise ValueError("there is no history before the cutoff")
        midnights = (
            days["std_date"].cast(pa.int32()).to_numpy().astype(np.int64) * DAY_HOURS
        )
        self._midnights = midnights[midnights < midnights[0] + span] - midnights[0]
        self.span, self.tick, self.n_rows = (
            span,
            1 / max(span - 1, 1),
            int(self._rows_before(span)),
        )
        days = days.slice(0, len(self._midnights))

        self.minutes = PackedHourlyArray(days["y"], self.n_rows)
        self.scale = np.abs(self.minutes.values).max() or 1.0

        frequencies = [wave.speed for wave in spec.waves]
        stride = _HARMONIC_STRIDE * DAY_HOURS
        self._far_waves, self._near_waves, self._hour_waves = (
            np.exp(1j * np.outer(np.arange(0, end, step), frequencies))
            for end, step in [(span, stride), (stride, DAY_HOURS), (DAY_HOURS, 1)]
        )
        self._conditions = [
            (
                [wave.name == name for wave in spec.waves],
                PackedHourlyArray(days[column], self.n_rows),
            )
            for name, column in spec.condition_columns.items()
        ]

        day_labels = days["labels"].combine_chunks()
        encoded = day_labels.flatten().dictionary_encode()
        holidays = np.zeros((len(days), len(encoded.dictionary)), bool)
        holidays[
            day_labels.value_parent_indices().to_numpy(), encoded.indices.to_numpy()
        ] = True
        is_exclusive = _mutually_exclusive_columns(holidays)
        order = is_exclusive.argsort(kind="stable")
        self.labels = encoded.dictionary.take(order).to_pylist()
        self._holidays = holidays.take(order, 1)

        regressors = [
            PackedHourlyArray(days[name], self.n_rows)
            for name in spec.regressor_columns
        ]
        self.centres, self.spreads = np.reshape(
            [_standardization_params(x, self.n_rows) for x in regressors], (-1, 2)
        ).T
        self._measures = [
            *zip(regressors, self.centres, self.spreads),
            (self.minutes, 0.0, self.scale),
        ]
        self.width = 2 + 2 * len(frequencies) + len(regressors) + len(self.labels)
        self.n_dense = self.width - 1 - int(is_exclusive.sum())
        self.is_kept = self.n_rows * self.width <= _KEPT_CELLS

        # More blocks mean more stored sums but fewer rows to correct; the square root balances the two.
        n_blocks = min(max(math.isqrt(self.n_rows) * 2 // 3, 1), _MAX_BLOCKS)
        self._block_rows = -(-self.n_rows // n_blocks)
        self._n_blocks = -(-self.n_rows // self._block_rows)
        self._tail_cache: dict[tuple[int, ...], np.ndarray] = {}
        self._holiday_cache: dict[int, dict[int, slice]] = {}

    def last_minutes(self, count: int) -> np.ndarray:
        """Return the demand in the last ``count`` rows, left-padded with zeros if there are fewer."""
        rows = np.arange(self.n_rows - count, self.n_rows)
        return self.minutes.at(*np.divmod(np.maximum(rows, 0), DAY_HOURS)) * (rows >= 0)

    def chunks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``t`` and ``z`` for all hours in chunks, or as a single chunk if the matrix is cached."""
        chunk_size = self.n_rows if self._kept else _CHUNK_ROWS
        for first in range(0, self.n_rows, chunk_size):
            yield self._run(first, min(first + chunk_size, self.n_rows))

    def holiday_columns(self, block_size: int) -> dict[int, slice]:
        """Map each block of ``block_size`` rows to the slice spanning its nonzero indicators after ``n_dense``.

        Blocks with none are omitted. A year has as many indicators as other columns, but a few days use hardly any.
        """
        if block_size not in self._holiday_cache:
            columns = defaultdict(list)
            first_holiday = self.width - 1 - len(self.labels)
            for day, offset in np.argwhere(
                self._holidays[:, self.n_dense - first_holiday :]
            ).tolist():
                for block in range(
                    day * DAY_HOURS // block_size,
                    -(-(day + 1) * DAY_HOURS // block_size),
                ):
                    columns[block].append(self.n_dense + offset)
            self._holiday_cache[block_size] = {
                block: slice(min(x), max(x) + 1) for block, x in columns.items()
            }
        return self._holiday_cache[block_size]

    @cached_property
    def gram(self) -> np.ndarray:
        """The Gram matrix: the sum of ``z z'`` over all hours."""
        return sum(z.T @ z for _, z in self.chunks())

    def sum_moments(
        self, knots: np.ndarray, rows: tuple[int, ...], moments: np.ndarray
    ) -> None:
        """Sum ``w z z'`` for w = 1, then for w = h and h^2 of each knot's hinge ``h = max(t - knot, 0)``.

        Writes the given ``rows`` of each matrix to ``moments``. Knots differ between trials, so each sum starts
        from the shared suffix sums at the nearest block boundary and corrects for the hours in between.
        """
        suffix_sums = self._tails(rows)
        knot_times = knots * self.tick
        knot_rows = self._rows_before(knots)
        blocks = np.rint(knot_rows / self._block_rows).astype(int)
        hinge_coefs = np.zeros((len(knots), 2, 3))
        hinge_coefs[:, 0, 0], hinge_coefs[:, 1, 0] = -knot_times, [
            t**2 for t in knot_times.tolist()
        ]
        hinge_coefs[:, 0, 1], hinge_coefs[:, 1, 1], hinge_coefs[:, 1, 2] = (
            1,
            -2 * knot_times,
            1,
        )

        moments[0] = suffix_sums[0, 0].reshape(len(rows), -1)
        moment_pairs = moments[1:].reshape(len(knots), 2, -1)
        batch_size = max(2 * _CHUNK_ROWS // self._block_rows, 1)
        for batch in (
            slice(first, first + batch_size)
            for first in range(0, len(knots), batch_size)
        ):
            corrections = self._between(
                knot_times[batch],
                knot_rows[batch],
                blocks[batch] * self._block_rows,
                rows,
            )
            if len(rows) == 1:
                np.add(
                    hinge_coefs[batch] @ suffix_sums[blocks[batch]],
                    [*corrections],
                    out=moment_pairs[batch],
                )
                continue
            # Sum full matrices one knot at a time, while they are still in the CPU cache.
            for pair, coefs, block, correction in zip(
                moment_pairs[batch], hinge_coefs[batch], blocks[batch], corrections
            ):
                np.add(
                    coefs.dot(suffix_sums[block]), correction.reshape(2, -1), out=pair
                )

    def _between(
        self,
        knot_times: np.ndarray,
        knot_rows: np.ndarray,
        boundary_rows: np.ndarray,
        rows: tuple[int, ...],
    ) -> Iterator[np.ndarray]:
        """Yield the correction to each knot's two sums, reading only the rows between it and its block boundary."""
        lengths = np.abs(boundary_rows - knot_rows)
        ends = lengths.cumsum()
        time, z = self._rows(
            np.arange(ends[-1])
            + (np.maximum(knot_rows, boundary_rows) - ends).repeat(lengths)
        )
        hinge = time - knot_times.repeat(lengths)
        signed_hinge = hinge * np.sign(boundary_rows - knot_rows).repeat(lengths)
        weighted = _row_multipliers([signed_hinge, signed_hinge * hinge], z, rows)
        for first, end in pairwise([0, *ends.tolist()]):
            yield weighted[first:end].T.dot(z[first:end])

    def _rows_before(self, hours: np.ndarray | int) -> np.ndarray:
        day = self._midnights.searchsorted(hours, "right") - 1
        return day * DAY_HOURS + np.minimum(hours - self._midnights[day], DAY_HOURS)

    @cached_property
    def _kept(self) -> tuple[np.ndarray, np.ndarray] | None:
        """Cached ``t`` and ``z`` for all hours, padded with a block of zeros, or None if too large to cache."""
        if not self.is_kept:
            return None
        n_days = len(self._midnights)
        n_hours = n_days * DAY_HOURS
        time = np.zeros(n_hours + self._block_rows)
        z = np.empty((n_hours + self._block_rows, self.width))
        z_by_day = z[:n_hours].reshape(n_days, DAY_HOURS, -1)
        time[:n_hours] = self._build(
            np.arange(n_days)[:, None], np.arange(DAY_HOURS), z_by_day
        ).ravel()
        z[self.n_rows :] = 0
        return time, z

    def _run(self, first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_rows``, but for a contiguous range of rows."""
        return (
            tuple(x[first:end] for x in self._kept)
            if self._kept
            else self._rows(np.arange(first, end))
        )

    def _rows(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``t`` and ``z`` (along a new last axis) for the given rows. ``z`` is zero past the last row."""
        if self._kept:
            return tuple(x.take(indices, 0, mode="clip") for x in self._kept)
        z = np.empty((*indices.shape, self.width))
        time = self._build(
            *np.divmod(np.minimum(indices, self.n_rows - 1), DAY_HOURS), z
        )
        z[indices >= self.n_rows] = 0
        return time, z

    def _build(self, day: np.ndarray, hour: np.ndarray, z: np.ndarray) -> np.ndarray:
        """Fill ``z`` in place for the given day and hour indices, and return their ``t``."""
        n_strides, remainder = np.divmod(
            self._midnights[day] // DAY_HOURS, _HARMONIC_STRIDE
        )
        midnight_waves = self._far_waves.take(n_strides, 0) * self._near_waves.take(
            remainder, 0
        )
        first_regressor = 1 + 2 * midnight_waves.shape[-1]
        first_holiday = self.width - 1 - len(self.labels)
        waves = z[..., 1:first_regressor].view(complex)
        np.multiply(midnight_waves, self._hour_waves.take(hour, 0), out=waves)
        for wave_mask, condition in self._conditions:
            waves[..., wave_mask] *= condition.at(day, hour)[..., None]
        z[..., 0] = 1
        z[..., first_holiday:-1] = self._holidays.take(day, 0)
        for column, (x, centre, scale) in zip(
            [*range(first_regressor, first_holiday), -1], self._measures
        ):
            z[..., column] = (x.at(day, hour) - centre) / scale
        return (self._midnights[day] + hour) * self.tick

    def _tails(self, rows: tuple[int, ...]) -> np.ndarray:
        """Return suffix sums of ``t^k z z'`` for k = 0, 1, 2, from the start of each block to the last hour."""
        if rows not in self._tail_cache:
            suffix_sums = np.zeros((self._n_blocks + 1, 3, len(rows) * self.width))
            holiday_slices = self.holiday_columns(self._block_rows)
            blocks_per_chunk = max(
                min(_CHUNK_ROWS, _CACHE_CELLS // len(rows)) // self._block_rows, 1
            )
            for first in reversed(range(0, self._n_blocks, blocks_per_chunk)):
                end = min(first + blocks_per_chunk, self._n_blocks)
                time, z = self._run(first * self._block_rows, end * self._block_rows)
                weighted = _row_multipliers(
                    [np.ones_like(time), time, time * time], z, rows
                )
                weighted, z = (
                    x.reshape(end - first, self._block_rows, -1) for x in (weighted, z)
                )
                sums = suffix_sums[first:end].reshape(len(z), -1, self.width)
                np.matmul(
                    weighted.mT, z[..., : self.n_dense], out=sums[..., : self.n_dense]
                )
                sums[..., -1:] = weighted.mT @ z[..., -1:].copy()
                for i, block in reversed([*enumerate(range(first, end))]):
                    if block in holiday_slices:
                        sums[i, :, holiday_slices[block]] = (
                            weighted[i].T @ z[i, :, holiday_slices[block]]
                        )
                    suffix_sums[block] += suffix_sums[block + 1]
            self._tail_cache[rows] = suffix_sums
        return self._tail_cache[rows]


def _mutually_exclusive_columns(flags: np.ndarray) -> np.ndarray:
    """Return a mask selecting columns of ``flags`` such that no two are true in the same row."""
    is_exclusive = np.ones(flags.shape[1], bool)
    for row in flags[flags.sum(axis=1) > 1]:
        is_exclusive[(row & is_exclusive).nonzero()[0][1:]] = False
    return is_exclusive


def _row_multipliers(
    weight_vectors: list[np.ndarray], z: np.ndarray, rows: tuple[int, ...]
) -> np.ndarray:
    """Return the matrix ``M`` such that ``M.T @ z`` gives the selected ``rows`` of each sum of ``w z z'``."""
    weights = np.array(weight_vectors)
    weighted = np.empty((len(z), len(weight_vectors), len(rows)))
    # Slice the leading columns without copying, and gather only the rest.
    n_leading = next((i for i, row in enumerate(rows) if row != i), len(rows))
    np.einsum(
        "hw,hc->hwc", weights.T.copy(), z[:, :n_leading], out=weighted[:, :, :n_leading]
    )
    for i in range(n_leading, len(rows)):
        weighted[:, :, i] = (weights * z[:, rows[i]]).T
    return weighted.reshape(len(z), len(weight_vectors) * len(rows))


def _standardization_params(
    regressor: PackedHourlyArray, n_rows: int
) -> tuple[float, float]:
    """Return a regressor's mean and standard deviation, or (0, 1) to leave a binary or constant one unchanged."""
    if not regressor.squares or np.isin(regressor.values, (0, 1)).all():
        return 0.0, 1.0
    return regressor.mean, math.sqrt(regressor.squares / (n_rows - 1))
