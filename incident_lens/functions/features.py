"""Derived features shared by the classifiers, the forecasters and the maps."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numbers import round_half_even

# Month names in calendar order, for labels of forecast periods.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]

# Colours of the three risk levels on the hotspot map.
RISK_COLORS = {"LOW": "#16a34a", "MEDIUM": "#eab308", "HIGH": "#dc2626"}


def spatial_bin(col: Column, decimals: int = 2) -> Column:
    """Coordinate rounded to a grid of 10^-decimals degrees, halves to even."""
    return round_half_even(col, decimals)


def weekday_monday0(ts: Column) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(ts)


def is_weekend(weekday: Column) -> Column:
    return F.when(weekday >= 5, 1).otherwise(0)


def month_sin(month: Column) -> Column:
    return F.sin(F.lit(2.0 * math.pi) * month / F.lit(12.0))


def month_cos(month: Column) -> Column:
    return F.cos(F.lit(2.0 * math.pi) * month / F.lit(12.0))


def quarter_of(month: Column) -> Column:
    return (F.floor((month - 1) / 3) + 1).cast("int")


def month_name(month: Column) -> Column:
    """Full English month name of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month.cast("int"))


def period_label(year: Column, month: Column) -> Column:
    """``YYYY-MM`` with a two-digit month."""
    return F.format_string("%d-%02d", year, month)


def risk_color(level: Column) -> Column:
    """Map colour of a risk level."""
    return (F.when(level == "LOW", RISK_COLORS["LOW"])
            .when(level == "MEDIUM", RISK_COLORS["MEDIUM"])
            .when(level == "HIGH", RISK_COLORS["HIGH"]))


def point_weight(risk_level: Column | None = None, is_correct: Column | None = None,
                 score: Column | None = None) -> Column:
    """Heat-map weight of a point; the first matching rule wins.

    HIGH 1, MEDIUM 0.72, LOW 0.45, a wrong prediction 1, a correct one 0.42,
    a score / 100 clamped to [0.3, 1], and 0.62 for a plain incident.
    """
    out = F.lit(0.62)
    if score is not None:
        out = F.when(score.isNotNull(), F.least(F.greatest(score / 100.0, F.lit(0.3)), F.lit(1.0))).otherwise(out)
    if is_correct is not None:
        out = F.when(is_correct == F.lit(True), 0.42).when(is_correct == F.lit(False), 1.0).otherwise(out)
    if risk_level is not None:
        out = (F.when(risk_level == "HIGH", 1.0).when(risk_level == "MEDIUM", 0.72)
               .when(risk_level == "LOW", 0.45).otherwise(out))
    return out
