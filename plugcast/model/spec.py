"""Model structure (``ModelSpec``) and tunable hyperparameters (``Settings``)."""

import json
import math
import re
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import NamedTuple

from plugcast.functions.hours import DAY_HOURS

GROWTH_TYPES = ("linear", "logistic")
SEASONALITY_MODES = ("additive", "multiplicative")

# Regressors with known future values, as SQL expressions that give 24 hourly values per daily row.
REGRESSORS = {
    "prev_day": "prev_day",
    "prev_week": "prev_week",
    "weekday": "array_repeat(weekday, 24)",
    "is_weekend": "array_repeat(is_weekend, 24)",
    "hour": "sequence(0, 23)",
    "month": "array_repeat(month, 24)",
}


class Harmonic(NamedTuple):
    """A Fourier harmonic of a seasonality; ``speed`` is its angular frequency in radians per hour."""

    name: str
    speed: float


@dataclass(frozen=True)
class Seasonality:
    """A seasonal pattern modelled by its first ``order`` Fourier harmonics.

    Seasonalities with the same name are reported as one component. ``prior_scale`` and ``mode``
    default to the values in ``Settings``. If ``condition`` is set, the seasonality applies only to
    hours where that column is true. It must be ``is_weekend`` or a column of the external table.
    """

    name: str
    period_days: float
    order: int
    prior_scale: float | None = None
    mode: str | None = None
    condition: str | None = None

    def __post_init__(self):
        if self.mode not in (None, *SEASONALITY_MODES):
            raise ValueError(f"unknown mode {self.mode!r} of seasonality {self.name}")
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ValueError(
                f"a seasonality name must be usable as a column, got {self.name!r}"
            )
        if (
            min(
                self.period_days,
                self.order,
                1 if self.prior_scale is None else self.prior_scale,
            )
            <= 0
        ):
            raise ValueError(
                f"period, order and prior scale of {self.name} must be positive"
            )

    @cached_property
    def waves(self) -> list[Harmonic]:
        base_frequency = math.tau / (self.period_days * DAY_HOURS)
        return [
            Harmonic(self.name, harmonic * base_frequency)
            for harmonic in range(1, self.order + 1)
        ]


# Built-in seasonalities can be disabled in Settings; the extra ones are added on top by default.
BUILT_IN_SEASONALITIES = (
    Seasonality("yearly", 365.25, 10),
    Seasonality("weekly", 7, 3),
    Seasonality("daily", 1, 4),
)
EXTRA_SEASONALITIES = (
    Seasonality("daily", 1, 3),
    Seasonality("weekly", 7, 5),
    Seasonality("yearly", 365.25, 10),
)


@dataclass(frozen=True)
class Settings:
    """The nine tunable hyperparameters of a model fit."""

    changepoint_prior_scale: float = 0.05
    seasonality_prior_scale: float = 10.0
    holidays_prior_scale: float = 10.0
    changepoint_range: float = 0.8
    n_changepoints: int = 25
    seasonality_mode: str = "additive"
    yearly_seasonality: bool = True
    weekly_seasonality: bool = True
    daily_seasonality: bool = True

    def __post_init__(self):
        if not all(scale > 0 for scale in self.prior_scales):
            raise ValueError("prior scales must be positive")
        if not 0 <= self.changepoint_range <= 1 or self.n_changepoints < 0:
            raise ValueError(
                "changepoint_range must be 0 to 1 and n_changepoints at least 0"
            )
        if self.seasonality_mode not in SEASONALITY_MODES:
            raise ValueError(f"unknown seasonality_mode {self.seasonality_mode!r}")

    @property
    def prior_scales(self) -> tuple[float, float, float]:
        return (
            self.changepoint_prior_scale,
            self.seasonality_prior_scale,
            self.holidays_prior_scale,
        )

    @property
    def multiplicative(self) -> bool:
        return self.seasonality_mode == "multiplicative"


@dataclass(frozen=True)
class ModelSpec:
    """The model structure shared by all models in a table.

    A ``logistic`` trend saturates between zero and the series' ``cap_minutes``. Pass an empty
    ``extra_seasonalities`` to keep only the built-in ones, or your own to replace the default three.
    ``supplied_regressors`` are columns of the external table, ordered after the built-in ``regressors``.
    """

    growth: str = "linear"
    extra_seasonalities: tuple[Seasonality, ...] = EXTRA_SEASONALITIES
    regressors: tuple[str, ...] = ("prev_day", "prev_week")
    supplied_regressors: tuple[str, ...] = ()

    def __post_init__(self):
        if self.growth not in GROWTH_TYPES:
            raise ValueError(f"unknown growth {self.growth!r}")
        unknown = [name for name in self.regressors if name not in REGRESSORS]
        if unknown:
            raise ValueError(
                f"no future values for {unknown}; choose from {list(REGRESSORS)}"
            )
        for seasonality in (*BUILT_IN_SEASONALITIES, *self.extra_seasonalities):
            component = self.cycles[seasonality.name]
            if (seasonality.mode, seasonality.condition) != (
                component.mode,
                component.condition,
            ):
                raise ValueError(
                    f"the seasonalities named {seasonality.name} differ in mode or condition"
                )

    @cached_property
    def cycles(self) -> dict[str, Seasonality]:
        """Mapping from component name to a representative seasonality."""
        return {s.name: s for s in (*BUILT_IN_SEASONALITIES, *self.extra_seasonalities)}

    @cached_property
    def supplied(self) -> dict[str, str]:
        """Mapping from each required external column to an alias that avoids name collisions."""
        conditions = [
            s.condition
            for s in self.cycles.values()
            if s.condition not in (None, "is_weekend")
        ]
        names = dict.fromkeys([*self.supplied_regressors, *conditions])
        return {name: f"supplied_{i}" for i, name in enumerate(names)}

    @cached_property
    def regressor_columns(self) -> list[str]:
        """All regressor column names, in coefficient order."""
        return [
            *self.regressors,
            *(self.supplied[name] for name in self.supplied_regressors),
        ]

    @cached_property
    def condition_columns(self) -> dict[str, str]:
        """Mapping from each conditional component to the column that enables it."""
        conditions = {
            name: s.condition for name, s in self.cycles.items() if s.condition
        }
        return {
            name: self.supplied.get(condition, condition)
            for name, condition in conditions.items()
        }

    @cached_property
    def waves(self) -> list[Harmonic]:
        """The distinct harmonics of all seasonalities, in coefficient order."""
        seasonalities = (*BUILT_IN_SEASONALITIES, *self.extra_seasonalities)
        return list(
            dict.fromkeys(harmonic for s in seasonalities for harmonic in s.waves)
        )

    def wave_variances(self, settings: Settings) -> list[float]:
        """Return the prior variance of each harmonic in ``waves``.

        A harmonic shared by two seasonalities is fitted once with their variances summed, which
        gives the same predictions as fitting it twice. Disabled harmonics have variance 0.
        """
        enabled = (
            s
            for s in BUILT_IN_SEASONALITIES
            if getattr(settings, f"{s.name}_seasonality")
        )
        variances = dict.fromkeys(self.waves, 0.0)
        for seasonality in (*enabled, *self.extra_seasonalities):
            for harmonic in seasonality.waves:
                variances[harmonic] += (
                    seasonality.prior_scale or settings.seasonality_prior_scale
                ) ** 2
        return list(variances.values())

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "ModelSpec":
        fields = json.loads(text)
        extra_seasonalities = tuple(
            Seasonality(**params) for params in fields["extra_seasonalities"]
        )
        supplied_regressors = tuple(fields.get("supplied_regressors", ()))
        return cls(
            fields["growth"],
            extra_seasonalities,
            tuple(fields["regressors"]),
            supplied_regressors,
        )
