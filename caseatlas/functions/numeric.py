"""Numeric rules: guarded ratios, decimal rounding and banding."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str,
          numerator_positive: bool = False) -> Column:
    """``numerator / denominator`` when the denominator is above 0.

    The numerator must be non-NULL, or above 0 when ``numerator_positive``.
    """
    num, den = _col(numerator), _col(denominator)
    ok = (num > 0) if numerator_positive else num.isNotNull()
    return F.when(ok & (den > 0), F.try_divide(num.cast("double"), den.cast("double")))


def per_10k(numerator: Column | str, population: Column | str,
            numerator_positive: bool = False) -> Column:
    """``numerator / (population / 10000)`` under the same guard as :func:`ratio`."""
    num, pop = _col(numerator), _col(population)
    ok = (num > 0) if numerator_positive else num.isNotNull()
    scaled = F.try_divide(pop.cast("double"), F.lit(10000.0))
    return F.when(ok & (pop > 0), F.try_divide(num.cast("double"), scaled))


def round_2(c: Column | str) -> Column:
    """Round a double to 2 decimals from its exact binary value, ties to even.

    This is what decimal formatting does, so the result agrees with
    round-half-even on the stored double; ``0.0`` is added to clear -0.0.
    """
    text = F.regexp_replace(F.format_number(_col(c), 2), ",", "")
    return text.cast("double") + F.lit(0.0)


def zero_floor(c: Column | str) -> Column:
    """NULL and negative values read as 0."""
    return F.greatest(F.coalesce(_col(c), F.lit(0)), F.lit(0))


def trend_band(change: Column | str) -> Column:
    """Band a weekly change: 1 fastest growth to 5 fastest decline; 0 and NULL none."""
    x = _col(change)
    return (F.when(x.isNull() | (x == 0), F.lit(None).cast("int"))
            .when(x > 0.5, F.lit(1)).when(x > 0.1, F.lit(2))
            .when(x > -0.1, F.lit(3)).when(x > -0.5, F.lit(4))
            .otherwise(F.lit(5)))
