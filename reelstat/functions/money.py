"""Movie finances. A cost or income of 0 means unknown."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_finances(cost="cost", income="income") -> Column:
    c, i = _col(cost), _col(income)
    return c.isNotNull() & i.isNotNull() & (c != 0) & (i != 0)


def profit_pct(cost="cost", income="income") -> Column:
    """``100 * (income - cost) / cost`` as a double where both are known, else NULL."""
    c, i = _col(cost), _col(income)
    # Decimals, because the difference of two 64-bit integers can need 65 bits.
    profit = (i.cast("decimal(20,0)") - c.cast("decimal(20,0)")).cast("double")
    value = (F.lit(100.0) * profit) / c.cast("double")
    return F.when(has_finances(c, i), value)
