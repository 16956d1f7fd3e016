"""Range checks for measurements."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from acequia.functions.numbers import nan_to_null
from acequia.functions.text import like_any

# Relative tolerance for computed bounds, so floating-point rounding does not produce false outliers.
LIMIT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class RangeRule:
    """Inclusive valid range for measurements whose parameter matches one of the LIKE patterns."""

    patterns: tuple[str, ...]
    low: float = -math.inf
    high: float = math.inf

    def applies(self, parameter: Column | str) -> Column:
        """Check whether the rule applies to the parameter."""
        return like_any(parameter, self.patterns)

    def broken(self, parameter: Column | str, value: Column | str) -> Column:
        """Check whether a measurement violates the rule. Null and NaN are never violations."""
        return self.applies(parameter) & ~nan_to_null(value).between(
            self.low, self.high
        )


def is_out_of_range(value: Column, low: Column, high: Column) -> Column:
    """Check whether a value is outside the computed bounds, allowing for ``LIMIT_TOLERANCE``."""
    return (low - value > LIMIT_TOLERANCE * F.abs(low)) | (
        value - high > LIMIT_TOLERANCE * F.abs(high)
    )


def threshold_status(is_monitored: Column, is_violation: Column) -> Column:
    """Aggregate to ALERTA if any row is a violation, OK if any row is monitored, and SIN_DATO otherwise."""
    return (
        F.when(F.bool_or(is_violation), "ALERTA")
        .when(F.bool_or(is_monitored), "OK")
        .otherwise("SIN_DATO")
    )
