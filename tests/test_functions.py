from decimal import Decimal

from pyspark.sql import functions as F

from tripmart.functions import duration_minutes, exact_mean, parse_timestamp_text, percent_half_even, round_money


def test_money_rounds_half_away_after_fifteen_digits(spark):
    df = spark.createDataFrame([(1.005,), (0.004,), (2.675,), (-1.005,), (None,), (12.3450000000000001,)], "x double")
    got = [r[0] for r in df.select(round_money("x")).collect()]
    assert got == [Decimal("1.01"), Decimal("0.00"), Decimal("2.68"), Decimal("-1.01"), None, Decimal("12.35")]


def test_duration_is_wall_clock_across_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql(
            "SELECT timestamp_ntz'2023-03-12 01:50:00' a, timestamp_ntz'2023-03-12 03:10:30' b"
        )
        assert df.select(duration_minutes(F.col("a"), F.col("b"))).first()[0] == Decimal("80.50")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_timestamp_text_accepts_only_one_form(spark):
    values = ["2023-09-01 10:00:00", "09/01/2023 10:00", "junk", "", "N/A", "0000-00-00 00:00:00", "2023-09-31 25:61:00", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_timestamp_text(F.col("s"))).collect()]
    assert got[0] is not None and str(got[0]) == "2023-09-01 10:00:00"
    assert got[1:] == [None] * 7


def test_percentage_rounds_exact_halves_to_even(spark):
    df = spark.createDataFrame([(3, 2000), (1, 8), (5, 0)], "a long, b long")
    got = [r[0] for r in df.select(percent_half_even(F.col("a"), F.col("b"), 1)).collect()]
    # 0.15 -> 0.2 (exact half, even neighbour), 12.5 -> 12.5, empty -> 0.0
    assert got == [0.2, 12.5, 0.0]


def test_mean_is_rounded_once(spark):
    rows = [(Decimal("0.01"),)] * 10_000 + [(Decimal("0.00"),)] * 10_001
    df = spark.createDataFrame(rows, "v decimal(8,2)")
    got = df.agg(exact_mean(F.sum("v"), F.count("v"), 2)).first()[0]
    assert got == Decimal("0.00")


def test_optional_formats_parse_as_wall_clock(spark):
    from tripmart.operators.conform import coerce_timestamps

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2023-03-12 02:30:00",), ("03/12/2023 02:30",), ("junk",), (None,)], "t string")
        got = [r[0] for r in coerce_timestamps(df, ["t", "absent"], ["MM/dd/yyyy HH:mm"]).collect()]
        assert [str(v) if v else None for v in got] == ["2023-03-12 02:30:00", "2023-03-12 02:30:00", None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
