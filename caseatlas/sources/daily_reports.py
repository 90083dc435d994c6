"""Daily case files: header check, record parsing and county-code repair.

Raw input is one row per text line: ``file_path, fetched_at, line_no, line``.
A file may have been fetched more than once; only the copy with the latest
``fetched_at`` of each path counts.  Line 1 is the header and must be one of
the five known layouts; the other lines are CSV records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from caseatlas.functions.parsing import (
    file_date_of_path, lenient_count, pad_county_code, parse_last_update, strip_bom,
)
from caseatlas.operators.sizing import broadcast_if_small
from caseatlas.rules import PLACEHOLDER_FIPS, REPORT_LAYOUTS, daily_overrides

DAILY_COLUMNS = (
    "file_date", "fips", "country", "state", "county", "lat", "long", "last_update",
    "cases", "deaths", "recovered", "active", "combined_key",
)

_FIELDS = [f"c{i}" for i in range(14)]
_RECORD_SCHEMA = ", ".join(f"{name} string" for name in _FIELDS)
# Double-quote quoting with doubled quotes inside, blanks read as NULL.
_CSV_OPTIONS = {"quote": '"', "escape": '"'}


def read_report_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of one file, or of all files in ``folder`` at any depth, whose names end in ``.csv``, as raw input.

    ``fetched_at`` is the time a file was last changed. Each file is read whole by one task,
    which numbers its lines; blank lines are left out but keep their number.
    """
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv")
    lines = files.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.posexplode(F.split("value", "\r\n|\r|\n")).alias("place", "line"))
    return lines.filter(F.col("line") != "").select(
        "file_path", "fetched_at", (F.col("place") + 1).alias("line_no"), "line")


def layout_of(header: Column) -> Column:
    """Layout number 1-5 of an exact header line, else NULL."""
    expr = None
    for number, text in enumerate(REPORT_LAYOUTS, start=1):
        expr = (F.when(header == text, F.lit(number)) if expr is None
                else expr.when(header == text, F.lit(number)))
    return expr


def file_copies(lines: DataFrame) -> DataFrame:
    """One row per file copy ``(file_path, fetched_at)``: its header text
    (one leading byte-order mark removed), layout number and record count.

    Headers come from a scan of first lines only, and records are counted
    without reading their text.  The result has one row per copy, so everything
    built on it is small next to the lines.
    """
    copy = ["file_path", "fetched_at"]
    counts = lines.groupBy(*copy).agg(F.count_if(F.col("line_no") > 1).alias("records"))
    headers = lines.filter(F.col("line_no") == 1).groupBy(*copy).agg(F.max("line").alias("raw_header"))
    copies = counts.join(headers, copy, "left")
    header = strip_bom(F.col("raw_header"))
    return copies.select(
        "file_path", "fetched_at",
        header.alias("header"),
        layout_of(header).alias("layout"),
        F.col("records").cast("bigint").alias("records"),
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """One row per file copy: its header, layout, acceptance and record count."""
    return file_copies(lines).select(
        "file_path",
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
        "header", "layout",
        F.col("layout").isNotNull().alias("accepted"),
        "records",
    )


def accepted_files(lines: DataFrame) -> DataFrame:
    """Latest copy of every file path whose header is a known layout.

    Columns: ``file_path, fetched_at, layout, records, file_date``.  A path
    whose latest copy has an unknown header (or none) loads nothing, even if
    an earlier copy was good.  The table has one row per path, so it stays
    small next to the lines it selects.
    """
    latest = (file_copies(lines).groupBy("file_path")
              .agg(F.max_by(F.struct("fetched_at", "layout", "records"), "fetched_at").alias("c"))
              .select("file_path", "c.fetched_at", "c.layout", "c.records"))
    return (latest.filter(F.col("layout").isNotNull())
            .withColumn("file_date", file_date_of_path(F.col("file_path"))))


def republished_copies(lines: DataFrame) -> DataFrame:
    """Accepted copies of the files that were fetched more than once.

    ``previous`` and ``following`` are the fetch times of the same file's accepted copies
    before and after; copies with an unknown header count as never fetched.
    """
    in_order = Window.partitionBy("file_path").orderBy("fetched_at")
    copies = file_copies(lines).filter(F.col("layout").isNotNull())
    return copies.select(
        "file_path", "fetched_at", "layout", file_date_of_path("file_path").alias("file_date"),
        F.lag("fetched_at").over(in_order).alias("previous"),
        F.lead("fetched_at").over(in_order).alias("following"),
    ).filter("previous is not null or following is not null")


def parse_records(lines: DataFrame, files: DataFrame | None = None,
                  keep: tuple[str, ...] = ("file_date", "layout")) -> DataFrame:
    """Records of the accepted latest file copies, split into named text fields.

    Keeps the text of the count columns (``*_text``) next to the layout so
    that audits can apply their own parsing rules.  No key repair is done.
    A given ``files`` should be stored or persisted: it is broadcast when it is
    small enough, so that the lines are not shuffled.  ``keep`` names the columns of
    ``files`` that every record carries; key repair needs ``layout``.
    """
    files = accepted_files(lines) if files is None else broadcast_if_small(files)
    records = (lines.filter(F.col("line_no") > 1)
               .join(files, ["file_path", "fetched_at"])
               .select(*keep, F.from_csv(F.col("line"), _RECORD_SCHEMA, _CSV_OPTIONS).alias("r")))
    r = F.col("r")
    old = F.col("layout") <= 2
    return records.select(
        *keep,
        F.when(~old, r["c0"]).alias("fips"),
        F.when(~old, r["c1"]).alias("county"),
        F.when(old, r["c0"]).otherwise(r["c2"]).alias("state"),
        F.when(old, r["c1"]).otherwise(r["c3"]).alias("country"),
        F.when(F.col("layout") == 2, r["c6"]).when(~old, r["c5"]).alias("lat"),
        F.when(F.col("layout") == 2, r["c7"]).when(~old, r["c6"]).alias("long"),
        F.when(old, r["c2"]).otherwise(r["c4"]).alias("last_update_text"),
        F.when(old, r["c3"]).otherwise(r["c7"]).alias("cases_text"),
        F.when(old, r["c4"]).otherwise(r["c8"]).alias("deaths_text"),
        F.when(old, r["c5"]).otherwise(r["c9"]).alias("recovered_text"),
        F.when(~old, r["c10"]).alias("active_text"),
        F.when(~old, r["c11"]).alias("combined_key"),
    )


def with_key_resolution(records: DataFrame, key_rules: DataFrame) -> DataFrame:
    """Add ``override_fips``, ``unresolved`` and ``repaired_fips`` to parsed records.

    Only US records of layouts 3-5 are repaired.  A blank or placeholder code
    takes the name-matched override (a NULL county matches an empty one);
    otherwise a 4-character code gets its leading zero back.  The rule table
    is small and fixed, so it is broadcast after a size check.
    """
    overrides = broadcast_if_small(daily_overrides(key_rules).select(
        F.col("state").alias("o_state"), F.col("county").alias("o_county"),
        F.col("fips").alias("override_fips")))
    joined = records.join(
        overrides,
        (records["state"] == overrides["o_state"])
        & (F.coalesce(records["county"], F.lit("")) == overrides["o_county"]),
        "left")
    repairable = (F.col("country") == "US") & (F.col("layout") >= 3)
    placeholder = F.col("fips").isNull() | (F.col("fips") == PLACEHOLDER_FIPS)
    repaired = (F.when(repairable & placeholder & F.col("override_fips").isNotNull(), F.col("override_fips"))
                .when(repairable & ~placeholder, pad_county_code(F.col("fips")))
                .otherwise(F.col("fips")))
    return (joined.drop("o_state", "o_county")
            .withColumn("unresolved", placeholder & F.col("override_fips").isNull())
            .withColumn("repaired_fips", repaired))


def typed_rows(resolved: DataFrame, *extra: str) -> DataFrame:
    """The stored daily table's columns, and ``extra`` ones, from records with resolved keys."""
    return resolved.select(
        "file_date",
        F.col("repaired_fips").alias("fips"),
        "country", "state", "county", "lat", "long",
        parse_last_update(F.col("last_update_text")).alias("last_update"),
        lenient_count("cases_text").alias("cases"),
        lenient_count("deaths_text").alias("deaths"),
        lenient_count("recovered_text").alias("recovered"),
        lenient_count("active_text").alias("active"),
        "combined_key", *extra,
    )


def daily_report_rows(lines: DataFrame, key_rules: DataFrame) -> DataFrame:
    """Every record of the accepted latest daily files as a typed, repaired row."""
    return typed_rows(with_key_resolution(parse_records(lines), key_rules))


def apply_corrections(rows: DataFrame, patches) -> DataFrame:
    """Set ``column`` to ``value`` on rows matching a patch's fips and date.

    ``patches`` is a short user list of ``(fips, file_date, column, value)``;
    later patches win.  Each becomes a conditional expression, so no join or
    shuffle is added and the row count is kept.
    """
    exprs = {}
    for fips, file_date, column, value in patches:
        current = exprs.get(column, F.col(column))
        hit = (F.col("fips") == F.lit(fips)) & (F.col("file_date") == F.lit(file_date).cast("date"))
        exprs[column] = F.when(hit, F.lit(value).cast(rows.schema[column].dataType)).otherwise(current)
    return rows.withColumns(exprs) if exprs else rows
