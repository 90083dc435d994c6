"""Jobs over one small set of raw tables, with every result worked out by hand.

All places, codes and numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from caseatlas.plans import queries
from caseatlas.rules import REPORT_LAYOUTS

MARCH = [None, *(dt.date(2020, 3, day) for day in range(1, 32))]
POPULATIONS = ("census2010pop", "popestimate2010", "popestimate2011", "popestimate2012", "popestimate2013", "popestimate2014",
               "popestimate2015", "popestimate2016", "popestimate2017", "popestimate2018")


def daily(day, *records):
    lines = [REPORT_LAYOUTS[2], *(f"{fips},{county},{state},US,2020-03-{day} 22:00:00,,,{cases},{deaths},0,0,x" for fips, county, state, cases, deaths in records)]
    return [(f"daily/x/03-{day}-2020.csv", dt.datetime(2020, 4, 1), n, line) for n, line in enumerate(lines, 1)]


METRO, MICRO, DIVISION, COUNTY = ("Metropolitan Statistical Area", "Micropolitan Statistical Area", "Metropolitan Division", "County or equivalent")
# Name: columns, rows. A last column * stands for all population columns with the same value.
TABLES = {
    "census_counties": ("sumlev string, region int, division int, state int, county int, stname string, ctyname string, estimatesbase2010 long, *", [
        ("040", 1, 2, 1, 0, "Alpha", "Alpha", 0, 1000), ("050", 1, 2, 1, 1, "Alpha", "Ash County", 0, 600),
        ("050", 1, 2, 1, 3, "Alpha", "Birch County", 0, 400), ("040", 3, 5, 2, 0, "Beta", "Beta", 0, 501),
        ("050", 3, 5, 2, 1, "Beta", "Cedar Parish", 0, 500), ("050", 3, 5, 3, 1, "Gamma", "Dogwood County", 0, 70)]),
    "state_names": ("state_name string, abbreviation string", [("Alpha", "AL"), ("Beta", "BE"), ("Delta", "DE")]),
    "metro_delineation": ("cbsa int, mdiv int, stcou string, name string, lsad string, *", [
        (10100, None, None, "Ash-Birch, AL", METRO, 1001), (10100, 10101, None, "Ash Division", DIVISION, 600),
        (10100, 10101, "01001", "Ash County, AL", COUNTY, 600), (10100, None, "01003", "Birch County, AL", COUNTY, 400),
        (10200, None, None, "Cedar, BE", MICRO, 502), (10200, None, "02001", "Cedar Parish, BE", COUNTY, 500)]),
    "hospitals": ("objectid long, fips string, county_name string, state_name string, num_licensed_beds string, num_staffed_beds string, "
                  "num_icu_beds string, bed_utilization string, x string, y string, hospital_name string, hospital_type string, hq_address string, "
                  "hq_address1 string, hq_city string, hq_state string, hq_zip_code string, state_fips string, cnty_fips string, "
                  "potential_increase_in_bed_capac string", [
        (1, "01001", "Ash", "Alpha", "100", "80", "10", "0.5", *["-"] * 12), (2, "01001", "ASH ", "Alpha", "300.0", "200", " ", "0.9", *["-"] * 12),
        (3, "02001", "Cedar", "Beta", "", "30", "", "", *["-"] * 12)]),
    "labor_area_sheet": ("row_no long, state_code string, state_name string, state_abbr string, area_code string, area_name string, "
                         "county_code string, township_code string, county_name string", [
        (1, "01", "Alpha", "AL", " 10100", "Ash-Birch, AL", "001", "000", "Ash County"), (2, "01", "Alpha", "AL", "10100 ", "ASH", "003", "000", "Birch County"),
        (3, "02", "Beta", "BE", "20200", "Far, BE", "001", "000", "Cedar Parish"), (4, "02", "Beta", "BE", "0200001", "Rest of Beta", "001", "005", "Cedar Town"),
        (5, "72", "Puerto", "PR", "30300", "Isla, PR", "001", "000", "Isla")]),
    "town_shares": ("area_id string, state_name string, county_code string, township_code string, town_name string, share double", [
        ("0200001", "Beta", "001", "005", "Cedar Town", 0.5), ("0200001", "Beta", "009", "006", "Lost Town", 0.25),
        ("0200001", "Nowhere", "001", "007", "Void", 0.125)]),
    "oes_employment": ("area string, area_title string, area_type string, occ_code string, occ_title string, o_group string, tot_emp string", [
        ("10100", "A", "4", "29-1071", "Assistants", "detailed", "30"), ("10100", "A", "4", "29-1141", "Nurses", "detailed", "100"),
        ("10100", "A", "4", "00-0000", "All", "total", "9000"), ("0200001", "R", "6", "29-1071", "Assistants", "detailed", "11"),
        ("0200001", "R", "6", "29-1141", "Nurses", "detailed", "**")]),
    "key_rules": ("rule string, state string, county string, fips string", [
        ("series_override", "Beta", "Cedar City", "02001"), ("allowed_absent", "", "", "01003"), ("ignored", "", "", "66")]),
    "county_series": ("date string, county string, state string, fips string, cases string, deaths string", [
        ("2020-03-20", "Ash", "Alpha", "01001", "5", "0"), ("2020-03-21", "Ash", "Alpha", "01001", "8", "1"), ("2020-03-21", "Cedar City", "Beta", "", "3", ""),
        ("2020-03-21", "Unknown", "Beta", "", "2", "0"), ("2020-03-21", "Elm", "Alpha", "01999", "12.0", "0"), ("2020-03-25", "Ash", "Alpha", "01001", "99", "9")]),
    "report_lines": ("file_path string, fetched_at timestamp, line_no int, line string", [
        *daily(22, ("1001", "Ash", "Alpha", 10, 1), ("01003", "Birch", "Alpha", 4, 0), ("90049", "Unassigned", "Alpha", 7, 0), ("66", "", "Guam", 1, 0)),
        *daily(24, ("01001", "Ash", "Alpha", 15, 2), ("01003", "Birch", "Alpha", "", "n/a"), ("02001", "Cedar", "Beta", "6.7", 0))]),
}


@pytest.fixture(scope="module")
def raw_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("raw"))
    for name, (columns, rows) in TABLES.items():
        if columns.endswith("*"):
            columns = columns[:-1] + ", ".join(f"{c} long" for c in POPULATIONS)
            rows = [(*row[:-1], *[row[-1]] * len(POPULATIONS)) for row in rows]
        spark.createDataFrame(rows, columns).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


ASH, BIRCH, CEDAR = (("01001", "Ash County, AL", 600), ("01003", "Birch County, AL", 400), ("02001", "Cedar Parish, BE", 500))
ASH_BEDS, NO_BEDS, CEDAR_BEDS = (2, 400, 280, 10, 0.8), (None,) * 5, (1, None, 30, None, None)
BEDS = "num_hospitals licensed_beds staffed_beds icu_beds combined_bed_utilization"


def test_town_of_an_unknown_state_stops_the_load(spark, raw_folder):
    with pytest.raises(ValueError, match="Nowhere"):
        queries.town_share_load(spark, raw_folder)
