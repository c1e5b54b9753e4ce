"""Calendar features of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seasons by month: December to February is winter, then three months each.
SEASON_NAMES = ["Winter", "Spring", "Summer", "Fall"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(date) -> Column:
    """Monday = 0 ... Sunday = 6 (Spark's ``dayofweek`` starts at Sunday = 1)."""
    return F.weekday(_col(date)).cast("int")


def is_weekend(date) -> Column:
    return F.when(day_of_week(date) >= 5, 1).otherwise(0)


def season(month) -> Column:
    """Dec-Feb Winter, Mar-May Spring, Jun-Aug Summer, Sep-Nov Fall."""
    m = _col(month)
    return (F.when(m.isin(12, 1, 2), "Winter")
            .when(m.isin(3, 4, 5), "Spring")
            .when(m.isin(6, 7, 8), "Summer")
            .when(m.isNotNull(), "Fall"))


def season_order(season_col) -> Column:
    """1 for Winter ... 4 for Fall, the order in which season summaries are read."""
    return F.array_position(F.array(*[F.lit(s) for s in SEASON_NAMES]), _col(season_col)).cast("int")


def flag(condition: Column) -> Column:
    """0/1 integer flag; an unknown (NULL) condition counts as 0."""
    return F.when(condition, 1).otherwise(0)
