"""The prior of a triple's true reporting ratio: a mixture of two gamma distributions."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

PARAMETERS = ("alpha1", "beta1", "alpha2", "beta2", "p")


@dataclass(frozen=True)
class Prior:
    """The mixture ``p * Gamma(alpha1, beta1) + (1 - p) * Gamma(alpha2, beta2)`` (shape, rate)."""

    alpha1: float
    beta1: float
    alpha2: float
    beta2: float
    p: float

    def __post_init__(self) -> None:
        shapes_and_rates = (self.alpha1, self.beta1, self.alpha2, self.beta2)
        if not (
            all(0 < value < math.inf for value in shapes_and_rates) and 0 <= self.p <= 1
        ):
            raise ValueError(
                f"shapes and rates must be positive and p within [0, 1]: {self}"
            )


class RowPrior(NamedTuple):
    """A prior with per-row parameters, accepted by every formula that takes a Prior."""

    alpha1: Column
    beta1: Column
    alpha2: Column
    beta2: Column
    p: Column

    @classmethod
    def from_columns(cls) -> RowPrior:
        """Read each parameter from the column of the same name."""
        return cls(*map(col, PARAMETERS))

    @property
    def is_valid(self) -> Column:
        all_positive = (
            (self.alpha1 > 0) & (self.beta1 > 0) & (self.alpha2 > 0) & (self.beta2 > 0)
        )
        return coalesce(all_positive & self.p.between(0, 1), lit(False))


AnyPrior = Prior | RowPrior


def components(prior: AnyPrior) -> list[tuple[Column | float, Column | float]]:
    """Return the (shape, rate) of both mixture components."""
    return [(prior.alpha1, prior.beta1), (prior.alpha2, prior.beta2)]


# The default prior for scoring; all its weight is on component 1.
DEFAULT_PRIOR = Prior(6.810308e-07, 0.2364503, 2.499492e-04, 3.896551, 1.0)

# The standard starting point from DuMouchel (1999): a wide and a narrow component, with mean 1.
TEXTBOOK_PRIOR = Prior(0.2, 0.1, 2.0, 4.0, 1 / 3)
