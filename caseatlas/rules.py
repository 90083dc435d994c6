"""Fixed rule data of the case pipeline, stated once.

The values below must stay exactly as they are: they decide which daily
files are understood, which occupations count as health-care workforce and
which manual fixes are applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# The five accepted header lines of a daily case file, in layout order 1-5.
REPORT_LAYOUTS = (
    "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered",
    "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered,Latitude,Longitude",
    "FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key",
    "FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key,Incidence_Rate,Case-Fatality_Ratio",
    "FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key,Incident_Rate,Case_Fatality_Ratio",
)

# Timestamp formats found in the daily files' last-update column.
LAST_UPDATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "M/d/yyyy H:mm", "M/d/yy H:mm")

# County code written by the daily feed when it does not know the county.
PLACEHOLDER_FIPS = "90049"

# Code that the rule table gives to places that are to be discarded.
DISCARDED_CODE = "XXXXX"

# Repaired codes in this text range are out-of-state or unassigned buckets, never audited.
EXEMPT_CODE_RANGE = ("72000", "99999")

# The series feed is used before this date and the daily feed from it on.
SERIES_CUTOVER = "2020-03-22"

# Manual fixes of the loaded daily table: (fips, file_date, column, value).
DEFAULT_CORRECTIONS = (("12091", "2020-04-13", "cases", 103),)

# Pseudo-counties added to metro membership: (cbsa, code, name, population).
EXTRA_METRO_MEMBERS = ((39300, "90044", "Rhode Island Unassigned", 1),)

# Labor area types by code.
LABOR_AREA_TYPES = (("4", "MSA"), ("6", "Non-metropolitan area"))

# Occupation codes of health-care providers.
PROVIDER_OCCUPATIONS = (
    "29-1022", "29-1071", "29-1081", "29-1171", "29-1211", "29-1215",
    "29-1216", "29-1218", "29-1221", "29-1228", "29-1248",
)

# Occupation codes of other at-risk health-care workers.
OTHER_AT_RISK_OCCUPATIONS = ("29-1126", "29-1141", "29-1151", "29-1161", "29-2061")

# Calendar positions kept behind the newest date in exports.
MAX_HISTORY = 420

# Coordinate reference system written into the area export.
EXPORT_CRS = "urn:ogc:def:crs:EPSG::4269"

# Default length of the recent-increase series.
RECENT_INCREASES = 40

# Default ranking size.
TOP_N = 25


def _rules(key_rules: DataFrame, name: str) -> DataFrame:
    return key_rules.filter(F.col("rule") == name)


def daily_overrides(key_rules: DataFrame) -> DataFrame:
    """(state, county, fips) code fixes for daily records, one per name pair."""
    return (_rules(key_rules, "daily_override")
            .groupBy("state", "county").agg(F.min("fips").alias("fips")))


def series_overrides(key_rules: DataFrame) -> DataFrame:
    """(state, county, fips) code fixes for the series feed, one per name pair."""
    return (_rules(key_rules, "series_override")
            .groupBy("state", "county").agg(F.min("fips").alias("fips")))


def allowed_absent(key_rules: DataFrame) -> DataFrame:
    """County codes that may be missing from a daily file."""
    return _rules(key_rules, "allowed_absent").select("fips").distinct()


def ignored_codes(key_rules: DataFrame) -> DataFrame:
    """Codes that are never reported as unknown."""
    return _rules(key_rules, "ignored").select("fips").distinct()
