from pyspark.sql import functions as F

from caseatlas.functions.numeric import round_2, trend_band
from caseatlas.functions.parsing import lenient_count, pad_county_code, parse_last_update, strict_count


def test_count_parsing(spark):
    texts = ["12", "12.9", "-3", "", "n/a", "inf", "1e400", " 7 ", "-2.7", "12d", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(lenient_count("t").alias("l"), strict_count("t").alias("s")).collect()
    assert [r["l"] for r in rows] == [12, 12, -3, None, None, None, None, 7, -2, None, None]
    assert [r["s"] for r in rows] == [12, None, -3, None, None, None, None, 7, None, None, None]


def test_timestamps_and_codes(spark):
    df = spark.createDataFrame([("2020-03-22 23:45:01", "1001"), ("3/22/20 23:45", "01001"),
                                ("3/22/2020 3:05", "66"), ("2020-03-22T23:45:01", None), ("junk", "")],
                               "t string, c string")
    rows = df.select(parse_last_update("t").cast("string").alias("t"), pad_county_code("c").alias("c")).collect()
    assert [r["t"] for r in rows] == ["2020-03-22 23:45:01", "2020-03-22 23:45:00", "2020-03-22 03:05:00",
                                      "2020-03-22 23:45:01", None]
    assert [r["c"] for r in rows] == ["01001", "01001", "66", None, ""]


def test_round_2_matches_python(spark):
    values = [0.125, 0.135, 2.675, -0.001, 0.005, 1.005, -0.125, 0.4285714285714286, 1e6 + 0.125]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_2("v")).collect()]
    assert got == [round(v, 2) + 0.0 for v in values]
    assert str(got[3]) == "0.0"


def test_trend_bands(spark):
    values = [0.51, 0.5, 0.1, -0.1, -0.5, 0.0, None, -0.9]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in df.select(trend_band(F.col("v"))).collect()] == [1, 2, 3, 4, 5, None, None, 5]
