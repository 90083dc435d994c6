"""Jobs over the whole stored database: build it from the raw inputs, and bring it up to date
with the newest daily file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from caseatlas.functions.parsing import file_date_of_path
from caseatlas.operators import workforce
from caseatlas.plans.chain import CaseChain
from caseatlas.plans.loads import DAILY_SCHEMA, load_daily_reports, read_stored
from caseatlas.plans.queries import ReviewInputs, export_areas, review_table
from caseatlas.session import fresh_folder
from caseatlas.sinks.tables import gathered_by_date, read_table, replace_whole, write_table
from caseatlas.sources import census, daily_reports, labor

METRO_TABLES = ("census_msa", "census_mdiv", "census_msa_counties", "census_mdiv_counties")
LABOR_TABLES = ("bls_areas", "bls_area_counties")


def database_build(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store every table under ``target``, each replaced whole; return its rows and newest date.

    An unknown metro area type or town state name stops the job before any old table is
    touched.  The daily and series cases are partitioned by ``file_date``, so
    later loads can replace single dates.
    """
    chain = CaseChain(spark, folder)
    root = (target or fresh_folder(spark, "database")).rstrip("/")
    metro_rows = chain.materialize("metro-rows", census.metro_hierarchy(chain.delineation))
    labor_rows = chain.materialize("labor-rows", labor.labor_area_tables(chain.labor_sheet))
    towns = labor.town_share_rows(chain.raw("town_shares"), chain.state_codes, check=True)
    dated = {"daily_cases": (chain.corrected_rows, chain.accepted_files),
             "series_cases": (chain.series_rows, chain.series_rows.select("file_date", F.lit(1).alias("records")))}
    whole = {
        "census": chain.census, "census_state_codes": chain.state_codes, "hospitals": chain.hospitals, "states": chain.states,
        "bls_area_towns": towns, "bls_oes": chain.employment,
        "bls_area_match_type": workforce.classify_labor_areas(chain.labor_areas, chain.metros, chain.raw("town_shares")),
        **{name: metro_rows.filter(F.col("target") == name) for name in METRO_TABLES},
        **{name: labor_rows.filter(F.col("target") == name) for name in LABOR_TABLES},
    }
    tables = {}
    for name, (rows, per_date) in dated.items():
        largest = per_date.groupBy("file_date").agg(F.sum("records").alias("n")).agg(F.max("n")).first()[0] or 0
        write_table(gathered_by_date(rows, largest), f"{root}/{name}", partition_by=["file_date"])
        tables[name] = read_table(spark, f"{root}/{name}", rows.schema)
    for name, rows in whole.items():
        tables[name] = replace_whole(rows, f"{root}/{name}")
    report = None
    for name, table in tables.items():
        newest = F.max("file_date") if name in dated else F.lit(None).cast("date")
        row = table.agg(F.count(F.lit(1)).alias("rows"), newest.alias("newest_date")).select(
            F.lit(name).alias("table_name"), "rows", "newest_date")
        report = row if report is None else report.unionByName(row)
    return report


def update_daily(spark: SparkSession, folder: str, target: str, out_folder: str, gate: Column | None = None) -> DataFrame:
    """Review the newest daily file, load it into ``target`` if ``gate`` accepts it, and publish the
    area export from the stored table; return one row about the run.

    ``gate`` is a condition on the columns of the review row; without one every file is
    accepted.  The newest date is that of the newest file name; when none of its
    files has a county layout, the job fails and changes nothing.  Earlier dates are reviewed against
    what ``target`` holds.  A refused file leaves table and export as they were, and a rerun
    leaves the same rows and export.
    """
    chain = CaseChain(spark, folder)
    day = file_date_of_path("file_path")
    newest = chain.report_lines.agg(F.max(day)).first()[0]
    lines = chain.report_lines.filter(day == F.lit(newest))
    files = chain.materialize("report-files", daily_reports.accepted_files(lines))
    if files.filter("layout >= 3").isEmpty():
        raise ValueError(f"no daily file of {newest} has a known county layout")
    records = chain.materialize("daily-records", daily_reports.with_key_resolution(
        daily_reports.parse_records(lines, files), chain.key_rules))
    history = read_stored(spark, target, DAILY_SCHEMA).filter(F.col("file_date") < F.lit(newest)).unionByName(
        daily_reports.typed_rows(records))
    review = review_table(ReviewInputs(lines, chain.key_rules, chain.census, history, files, records).findings())
    review = chain.materialize("daily-review", review.withColumn(
        "accepted", F.lit(True) if gate is None else F.coalesce(gate, F.lit(False))))
    exported = last_date = None
    if review.first()["accepted"]:
        load_daily_reports(spark, lines, chain.key_rules, target)
        current = CaseChain(spark, folder, daily_rows=read_stored(spark, target, DAILY_SCHEMA))
        _, dated = export_areas(current, out_folder, overwrite=True)
        exported, last_date = spark.read.text(dated).count(), current.newest_date()
    loaded = read_stored(spark, target, DAILY_SCHEMA).filter(F.col("file_date") == F.lit(newest)).count()
    return review.select(
        "file_date", "unresolved", "unknown", "dropped", "unexpected_recovered", "accepted",
        F.lit(loaded).cast("bigint").alias("loaded_rows"), F.lit(exported).cast("bigint").alias("features"),
        F.lit(last_date).cast("date").alias("last_file_date"))
