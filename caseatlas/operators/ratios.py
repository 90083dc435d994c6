"""Per-capita, per-bed and fatality ratios, and user-declared metrics.

Two families share names but not definitions.  Display ratios are what a
map user reads: any non-NULL numerator over a positive denominator, using
the signed increase.  Net ratios feed the published bounds: the numerator
must be positive, beds are loaded net of deaths and the increase is the
clamped one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from caseatlas.functions.numeric import per_10k, ratio, zero_floor
from caseatlas.operators.series import AREA, with_newest_static

DISPLAY_RATIOS = ("cases_per_10k_people", "deaths_per_10k_people", "increase_per_10k_people",
                  "cases_per_bed", "cases_per_icu_bed", "deaths_per_case", "increase_per_icu_bed")
NET_RATIOS = ("cases_per_10k_people", "deaths_per_10k_people", "increase_per_10k_people",
              "cases_per_bed", "cases_per_icu_bed", "deaths_per_case")


def display_ratio_columns(increase: str = "signed_increase") -> dict[str, Column]:
    """The seven user-facing ratios over a row's own values."""
    cases, deaths, inc = F.col("cases"), F.col("deaths"), F.col(increase)
    return {
        "cases_per_10k_people": per_10k(cases, "population"),
        "deaths_per_10k_people": per_10k(deaths, "population"),
        "increase_per_10k_people": per_10k(inc, "population"),
        "cases_per_bed": ratio(cases, "staffed_beds"),
        "cases_per_icu_bed": ratio(cases, "icu_beds"),
        "deaths_per_case": F.when(cases > 19, ratio(deaths, cases)),
        "increase_per_icu_bed": ratio(inc, "icu_beds"),
    }


def with_display_ratios(series: DataFrame) -> DataFrame:
    """Add the display ratios; expects ``signed_increase``."""
    return series.withColumns(display_ratio_columns())


def with_net_ratios(series: DataFrame) -> DataFrame:
    """Add the six bound ratios; expects clamped ``increase``.

    Population and bed counts are the area's newest values, NULL read as 0.
    """
    s = with_newest_static(series, ("population", "staffed_beds", "icu_beds"))
    c, d = zero_floor(F.col("cases")), zero_floor(F.col("deaths"))
    pop = F.coalesce(F.col("newest_population"), F.lit(0))
    staffed = F.coalesce(F.col("newest_staffed_beds"), F.lit(0))
    icu = F.coalesce(F.col("newest_icu_beds"), F.lit(0))
    active = F.greatest(c - d, F.lit(0))
    return s.withColumns({
        "cases_per_10k_people": per_10k(c, pop, numerator_positive=True),
        "deaths_per_10k_people": per_10k(d, pop, numerator_positive=True),
        "increase_per_10k_people": per_10k(F.col("increase"), pop, numerator_positive=True),
        "cases_per_bed": ratio(active, staffed, numerator_positive=True),
        "cases_per_icu_bed": ratio(active, icu, numerator_positive=True),
        "deaths_per_case": F.when(c >= 20, ratio(d, c, numerator_positive=True)),
    }).drop("newest_population", "newest_staffed_beds", "newest_icu_beds")


@dataclass(frozen=True)
class MetricSpec:
    """A user-declared metric.

    ``kind`` is ``"increase"`` (signed daily change of ``source``) or
    ``"ratio"`` (``numerator / denominator``, per 10,000 when ``per_10k``,
    defined when the denominator exceeds ``above``).  Sources may name
    metrics declared earlier in the same list.
    """

    name: str
    kind: str
    source: str | None = None
    numerator: str | None = None
    denominator: str | None = None
    per_10k: bool = False
    above: float = 0.0


# The map's computed fields, in declaration order.
DEFAULT_METRICS = (
    MetricSpec("increase", "increase", source="cases"),
    MetricSpec("cases_per_10k_people", "ratio", numerator="cases", denominator="population", per_10k=True),
    MetricSpec("increase_per_10k_people", "ratio", numerator="increase", denominator="population",
               per_10k=True),
    MetricSpec("cases_per_bed", "ratio", numerator="cases", denominator="staffed_beds"),
    MetricSpec("cases_per_icu_bed", "ratio", numerator="cases", denominator="icu_beds"),
    MetricSpec("deaths_increase", "increase", source="deaths"),
    MetricSpec("deaths_per_10k_people", "ratio", numerator="deaths", denominator="population",
               per_10k=True),
    MetricSpec("deaths_per_case", "ratio", numerator="deaths", denominator="cases", above=19),
    MetricSpec("increase_per_icu_bed", "ratio", numerator="increase", denominator="icu_beds"),
)


def with_metrics(series: DataFrame, specs=DEFAULT_METRICS) -> DataFrame:
    """Add declared metrics in order, each able to use the ones before it.

    Increases look one row back in the area's date order; ratios are
    row-wise.  Everything is a built-in expression, so the whole list stays
    inside one window stage and generated code.
    """
    from caseatlas.operators.series import in_date_order

    out = series
    w = in_date_order()
    for spec in specs:
        if spec.kind == "increase":
            today, yesterday = F.col(spec.source), F.lag(spec.source).over(w)
            expr = F.when(today > 0, F.when(yesterday > 0, today - yesterday).otherwise(today))
        elif spec.kind == "ratio":
            num, den = F.col(spec.numerator), F.col(spec.denominator)
            ok = num.isNotNull() & den.isNotNull() & (den > spec.above)
            scaled = den.cast("double") / F.lit(10000.0) if spec.per_10k else den.cast("double")
            expr = F.when(ok, F.try_divide(num.cast("double"), scaled))
        else:
            raise ValueError(f"unknown metric kind {spec.kind!r}")
        out = out.withColumn(spec.name, expr)
    return out


__all__ = ["AREA", "DISPLAY_RATIOS", "NET_RATIOS", "MetricSpec", "DEFAULT_METRICS",
           "with_display_ratios", "with_net_ratios", "with_metrics"]
