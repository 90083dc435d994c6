"""Comparisons between case sources: the two feeds, copies of one file, and published
exports against today's series."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from caseatlas.functions.parsing import lenient_count
from caseatlas.operators.geography import named_counties
from caseatlas.operators.sizing import broadcast_if_small
from caseatlas.rules import DISCARDED_CODE
from caseatlas.sources import daily_reports

_PUBLISHED = ("properties struct<id: string, GEOID: string, area_type: string, cases: double, deaths: double, "
              "cases_history: array<double>, deaths_history: array<double>>")


def feed_comparison(daily_rows: DataFrame, series_rows: DataFrame) -> DataFrame:
    """Cases and deaths of both feeds per county code and date, and how far they differ.

    Rows without a code are left out.  Both feeds are stacked and summed in one
    aggregation, so a code that many places share is summed before the shuffle.
    """
    count = F.lit(None).cast("bigint")

    def side(rows: DataFrame, name: str, other: str) -> DataFrame:
        return rows.filter(~F.col("fips").isin("", DISCARDED_CODE)).select(
            "fips", "file_date", F.col("cases").alias(f"{name}_cases"), F.col("deaths").alias(f"{name}_deaths"),
            count.alias(f"{other}_cases"), count.alias(f"{other}_deaths"))

    both = side(daily_rows.filter(F.col("country") == "US"), "daily", "series").unionByName(
        side(series_rows, "series", "daily"))
    columns = ("daily_cases", "series_cases", "daily_deaths", "series_deaths")
    sums = both.groupBy("fips", "file_date").agg(*(F.sum(c).alias(c) for c in columns))
    return sums.select(
        "fips", "file_date", "daily_cases", "series_cases",
        (F.col("daily_cases") - F.col("series_cases")).alias("cases_difference"), "daily_deaths", "series_deaths",
        (F.col("daily_deaths") - F.col("series_deaths")).alias("deaths_difference"))


def state_case_attribution(spliced: DataFrame, census: DataFrame, states: DataFrame, metros: DataFrame,
                           members: DataFrame) -> DataFrame:
    """Per date and reported state, the cases that reach the county table, the metro table or neither.

    The row's code decides.  A county within a metro counts for both.  Cases are summed per
    code before the codes are looked up.
    """
    counties = named_counties(census, states).select("fips", F.lit(True).alias("in_county"), F.lit(False).alias("in_metro"))
    of_metros = members.join(metros.select("cbsa"), "cbsa", "left_semi").select(
        F.col("fips_stcou").alias("fips"), F.lit(False).alias("in_county"), F.lit(True).alias("in_metro"))
    places = counties.unionByName(of_metros).groupBy("fips").agg(
        F.max("in_county").alias("in_county"), F.max("in_metro").alias("in_metro"))
    by_code = spliced.groupBy("file_date", "state_name", "fips").agg(F.sum("cases").alias("cases"))
    known = by_code.join(broadcast_if_small(places), "fips", "left")
    county, metro = (F.coalesce(c, F.lit(False)) for c in ("in_county", "in_metro"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("cases"))), F.lit(0)).cast("bigint")
    return known.groupBy("file_date", "state_name").agg(
        total(F.lit(True)).alias("total_cases"), total(county).alias("county_cases"),
        total(metro).alias("metro_cases"), total(~county & ~metro).alias("unplaced_cases"))


def report_revisions(lines: DataFrame, key_rules: DataFrame, copies: DataFrame) -> DataFrame:
    """Places that a later copy of a daily file added, removed or gave other counts.

    ``copies`` are the stored :func:`~caseatlas.sources.daily_reports.republished_copies`.
    Every record counts once for its own copy and once, as the earlier state, for the copy
    after it, so one aggregation compares all neighbouring copies without a join.
    """
    records = daily_reports.with_key_resolution(daily_reports.parse_records(
        lines, copies, keep=("file_path", "fetched_at", "file_date", "layout", "previous", "following")), key_rules)
    uses = F.array_compact(F.array(
        F.when(F.col("previous").isNotNull(), F.struct(F.col("fetched_at").alias("copy"), F.lit(True).alias("later"))),
        F.when(F.col("following").isNotNull(), F.struct(F.col("following").alias("copy"), F.lit(False).alias("later")))))
    compared = records.select(
        "file_path", "file_date", "country", "state", "county", F.col("repaired_fips").alias("fips"),
        lenient_count("cases_text").alias("cases"), lenient_count("deaths_text").alias("deaths"), F.inline(uses))
    later = F.col("later")
    sums = compared.groupBy("file_path", "copy", "file_date", "country", "state", "county", "fips").agg(
        F.count_if(~later).alias("earlier_rows"), F.count_if(later).alias("later_rows"),
        *(F.sum(F.when(side, F.col(c))).alias(f"{name}_{c}")
          for c in ("cases", "deaths") for name, side in (("old", ~later), ("new", later))))
    same = F.col("old_cases").eqNullSafe(F.col("new_cases")) & F.col("old_deaths").eqNullSafe(F.col("new_deaths"))
    change = F.when(F.col("earlier_rows") == 0, "added").when(F.col("later_rows") == 0, "removed").when(~same, "changed")
    return sums.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "file_path", F.col("copy").cast("timestamp_ntz").alias("fetched_at"), "file_date", "country", "state", "county",
        "fips", "change", "old_cases", "new_cases", "old_deaths", "new_deaths")


def published_values(published: DataFrame, calendar: DataFrame) -> DataFrame:
    """Cases and deaths per export, area and date, as map exports published them.

    ``calendar`` holds all report dates by position, newest first.  An export's own numbers
    belong to the date in its name, item i of a history to the i-th report date before it.
    The last feature of a repeated area counts; features without an id are left out.
    """
    p = F.col("p")
    areas = published.select("export_name", "line_no", F.from_json("feature", _PUBLISHED)["properties"].alias("p")).select(
        "export_name", F.when(p["area_type"] == "County", "county").otherwise("metro").alias("area_kind"),
        F.coalesce(p["id"], p["GEOID"]).alias("geoid"), "line_no", "p").filter(F.col("geoid").isNotNull())
    last = areas.groupBy("export_name", "area_kind", "geoid").agg(F.max_by("p", "line_no").alias("p"))
    history = lambda name: F.concat(F.array(p[name]), F.coalesce(p[f"{name}_history"], F.array().cast("array<double>")))
    items = last.select("export_name", "area_kind", "geoid", F.posexplode(
        F.arrays_zip(history("cases").alias("cases"), history("deaths").alias("deaths"))).alias("item", "value")).select(
        "export_name", "area_kind", "geoid", "item", "value.cases", "value.deaths").filter(
        "cases is not null or deaths is not null")
    # Few exports meet one row per report date.
    exports = published.select("export_name").distinct().withColumn(
        "exported", F.try_to_date(F.substring("export_name", 1, 10), "yyyy-MM-dd"))
    exports = exports.join(calendar, F.col("file_date") < F.col("exported"), "left").groupBy("export_name", "exported").agg(
        F.min("position").alias("before"))
    placed = items.join(broadcast_if_small(exports), "export_name").withColumn(
        "position", F.when(F.col("item") > 0, F.col("before") + F.col("item") - 1))
    day = F.when(F.col("item") == 0, F.col("exported")).otherwise(F.col("file_date"))
    return placed.join(broadcast_if_small(calendar), "position", "left").select(
        "export_name", "area_kind", "geoid", day.alias("file_date"), "cases", "deaths").filter(F.col("file_date").isNotNull())


def published_restatements(published: DataFrame, calendar: DataFrame, series: DataFrame) -> DataFrame:
    """Published numbers that differ from today's ``series``, which may lack the date."""
    current = series.select("area_kind", "geoid", "file_date", F.col("cases").alias("current_cases"),
                            F.col("deaths").alias("current_deaths"))
    differs = lambda name: F.col(name).isNotNull() & ~F.col(name).eqNullSafe(F.col(f"current_{name}").cast("double"))
    return published_values(published, calendar).join(current, ["area_kind", "geoid", "file_date"], "left").filter(
        differs("cases") | differs("deaths")).select(
        "export_name", "area_kind", "geoid", "file_date", F.col("cases").cast("bigint").alias("published_cases"), "current_cases",
        F.col("deaths").cast("bigint").alias("published_deaths"), "current_deaths")
