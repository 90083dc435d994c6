"""Census population rows and metro delineation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from caseatlas.rules import EXTRA_METRO_MEMBERS

METRO_KINDS = ("Metropolitan Statistical Area", "Micropolitan Statistical Area")
DIVISION_KIND = "Metropolitan Division"
COUNTY_KIND = "County or equivalent"
KNOWN_LSAD = METRO_KINDS + (DIVISION_KIND, COUNTY_KIND)


def census_rows(census: DataFrame) -> DataFrame:
    """County and state-total rows keyed by a 5-character code.

    The code is the state number padded to 2 digits followed by the county
    number padded to 3; state totals end in ``000``.
    """
    return census.select(
        F.col("region").cast("int").alias("region"),
        F.col("division").cast("int").alias("division"),
        F.col("state").cast("int").alias("state_num"),
        F.col("county").cast("int").alias("county_num"),
        F.concat(F.lpad(F.col("state").cast("string"), 2, "0"),
                 F.lpad(F.col("county").cast("string"), 3, "0")).alias("fips"),
        F.col("stname").alias("state"),
        F.col("ctyname").alias("county"),
        F.col("popestimate2018").cast("bigint").alias("pop_2018"),
    )


def state_codes(census: DataFrame) -> DataFrame:
    """Distinct (2-digit state code, state name) pairs of the census rows."""
    return census.select(
        F.lpad(F.col("state").cast("string"), 2, "0").alias("state_code"),
        F.col("stname").alias("state_name"),
    ).distinct()


def check_metro_kinds(delineation: DataFrame) -> None:
    """Fail when a delineation row has an area type the loader does not know."""
    bad = (delineation.filter(~F.col("lsad").isin(*KNOWN_LSAD) | F.col("lsad").isNull())
           .select("lsad").limit(5).collect())
    if bad:
        kinds = sorted({str(row["lsad"]) for row in bad})
        raise ValueError(f"unknown metro area types: {kinds}")


def metros(delineation: DataFrame) -> DataFrame:
    """Metropolitan and micropolitan areas: ``cbsa, msa_name, msa_type, pop_2018``."""
    return delineation.filter(F.col("lsad").isin(*METRO_KINDS)).select(
        F.col("cbsa").cast("int").alias("cbsa"), F.col("name").alias("msa_name"),
        F.col("lsad").alias("msa_type"), F.col("popestimate2018").cast("bigint").alias("pop_2018"))


def divisions(delineation: DataFrame) -> DataFrame:
    """Metropolitan divisions: ``cbsa, mdiv, mdiv_name, pop_2018``."""
    return delineation.filter(F.col("lsad") == DIVISION_KIND).select(
        F.col("cbsa").cast("int").alias("cbsa"), F.col("mdiv").cast("int").alias("mdiv"),
        F.col("name").alias("mdiv_name"), F.col("popestimate2018").cast("bigint").alias("pop_2018"))


def metro_members(delineation: DataFrame, spark: SparkSession | None = None,
                  extra=EXTRA_METRO_MEMBERS) -> DataFrame:
    """Metro-to-county bridge: ``cbsa, fips_stcou, county_name, pop_2018``.

    Pseudo-counties from ``extra`` are added unless their (cbsa, code) pair
    is already a member, so unassigned cases still count towards a metro.
    """
    members = delineation.filter(F.col("lsad") == COUNTY_KIND).select(
        F.col("cbsa").cast("int").alias("cbsa"), F.col("stcou").alias("fips_stcou"),
        F.col("name").alias("county_name"), F.col("popestimate2018").cast("bigint").alias("pop_2018"))
    if not extra:
        return members
    spark = spark or delineation.sparkSession
    added = spark.createDataFrame(
        [(int(c), str(f), str(n), int(p)) for c, f, n, p in extra],
        "cbsa int, fips_stcou string, county_name string, pop_2018 bigint")
    added = added.join(members.select("cbsa", "fips_stcou"), ["cbsa", "fips_stcou"], "left_anti")
    return members.unionByName(added)


def division_members(delineation: DataFrame) -> DataFrame:
    """Division-to-county bridge: ``cbsa, mdiv, fips_stcou, county_name, pop_2018``."""
    return delineation.filter((F.col("lsad") == COUNTY_KIND) & F.col("mdiv").isNotNull()).select(
        F.col("cbsa").cast("int").alias("cbsa"), F.col("mdiv").cast("int").alias("mdiv"),
        F.col("stcou").alias("fips_stcou"), F.col("name").alias("county_name"),
        F.col("popestimate2018").cast("bigint").alias("pop_2018"))


def metro_hierarchy(delineation: DataFrame) -> DataFrame:
    """The four metro tables stacked, named in ``target``.

    Columns: ``target, cbsa, mdiv, code, name, kind, pop_2018``; a column a
    table lacks is NULL.  Fails first when an area type is unknown.
    """
    check_metro_kinds(delineation)
    null_int, null_str = F.lit(None).cast("int"), F.lit(None).cast("string")
    parts = [
        metros(delineation).select(F.lit("census_msa").alias("target"), "cbsa", null_int.alias("mdiv"),
                                   null_str.alias("code"), F.col("msa_name").alias("name"),
                                   F.col("msa_type").alias("kind"), "pop_2018"),
        divisions(delineation).select(F.lit("census_mdiv").alias("target"), "cbsa", "mdiv",
                                      null_str.alias("code"), F.col("mdiv_name").alias("name"),
                                      null_str.alias("kind"), "pop_2018"),
        metro_members(delineation).select(F.lit("census_msa_counties").alias("target"), "cbsa",
                                          null_int.alias("mdiv"), F.col("fips_stcou").alias("code"),
                                          F.col("county_name").alias("name"), null_str.alias("kind"),
                                          "pop_2018"),
        division_members(delineation).select(F.lit("census_mdiv_counties").alias("target"), "cbsa",
                                             "mdiv", F.col("fips_stcou").alias("code"),
                                             F.col("county_name").alias("name"), null_str.alias("kind"),
                                             "pop_2018"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
