"""Screening configuration: cohort selection and signal detection criteria."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from signalmine.prior import DEFAULT_PRIOR, Prior

# A stratum definition maps column names to SQL expressions over the demographics table.
Strata = Mapping[str, str]

EXACT_STRATA: Strata = {
    "gender": "gender",
    "age_bucket": "age",
    "time_bucket": "fda_dt",
}
BANDED_STRATA: Strata = {
    "gender": "gender",
    "age_bucket": "age div 10",
    "time_bucket": "left(fda_dt, 4)",
}
NO_STRATA: Strata = {}

ReportSelection = Literal["first", "latest"]
BoundParameterization = Literal["rate", "scale"]


@dataclass(frozen=True)
class Cohort:
    """Report inclusion criteria and stratification for a screen."""

    min_year: int = 2008
    max_age: int = 100
    representative: ReportSelection = "first"
    strata: Strata = field(default_factory=lambda: EXACT_STRATA)


@dataclass(frozen=True)
class Scoring:
    """Signal criteria: at least ``min_support`` reports and a lower bound >= ``threshold``.

    ``posterior`` selects whether ``beta + expected`` is a rate or a scale parameter. The model
    defines it as a rate. Legacy screens treated it as a scale and did not compute bounds above
    ``cap``; both options are available to reproduce their results. ``level`` is the posterior
    quantile used for the bound; the output column is named ``eb05`` regardless of the level.
    """

    prior: Prior = DEFAULT_PRIOR
    min_support: int = 3
    threshold: float = 2.0
    posterior: BoundParameterization = "rate"
    cap: float | None = None
    level: float = 0.05


SCALE_SCORING = Scoring(posterior="scale", cap=10.0)
