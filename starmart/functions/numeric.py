"""Exact rounded averages and default filling.

Averages of integer prices are rounded once, to two places, halves away from
zero, using integer arithmetic only: for a sum ``s`` and a count ``c`` the
result is ``sign(s) * floor((200*|s| + c) / (2*c)) / 100``.  Averaging a
double or dividing decimals would round twice (202/201 would give 1.01).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AVERAGE_TYPE = "decimal(18,2)"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_mean(total, count) -> Column:
    """``total / count`` rounded half away from zero to two places.

    ``total`` is an integral sum (long or decimal with scale 0) and ``count``
    the number of values summed; a zero or NULL count gives NULL.
    """
    s = _as_col(total).cast("decimal(38,0)")
    c = _as_col(count).cast("decimal(38,0)")
    numerator = F.abs(s) * F.lit(200) + c
    denominator = c * F.lit(2)
    # Subtracting the remainder first makes the division exact.
    magnitude = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("decimal(38,0)")
    signed = F.when(s < 0, -magnitude).otherwise(magnitude)
    value = (signed * F.lit(Decimal("0.01"))).cast(AVERAGE_TYPE)
    return F.when(c > 0, value)


def exact_rounded_avg(c) -> Column:
    """Aggregate: exact mean of the non-NULL integers in ``c``, two places."""
    x = _as_col(c)
    return rounded_mean(F.sum(x.cast("decimal(38,0)")), F.count(x))


def coalesce_default(c, default) -> Column:
    """First non-NULL of ``c`` and a default literal."""
    return F.coalesce(_as_col(c), F.lit(default))
