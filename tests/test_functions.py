import datetime as dt

from wardlens.functions import age_at, age_band, hash_fraction, parse_plain_decimal, risk_tier, round_half_even


def test_age_bands(spark):
    df = spark.createDataFrame([(a,) for a in (0, 12, 13, 69, 70, 120, -1, 121, None)], "a int")
    got = [r[0] for r in df.select(age_band("a")).collect()]
    assert got == ["0-12", "0-12", "13-19", "60-69", "70+", "70+", None, None, None]


def test_round_half_even_and_tiers(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (0.05,), (0.1,), (0.19,), (0.2,)], "x double")
    rows = df.select(round_half_even("x", 2).alias("r"), risk_tier("x").alias("t")).collect()
    assert [r.r for r in rows[:2]] == [0.12, 0.14]
    assert [r.t for r in rows[2:]] == ["Low", "Medium", "Medium", "High"]


def test_hash_fraction_is_portable(spark):
    df = spark.createDataFrame([("7",)], "k string")
    v = df.select(hash_fraction("k", 42).alias("h")).first().h
    assert v == 1409445407 / 4294967296.0


def test_age_at_leap_day(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2021, 2, 28)), (dt.date(1950, 3, 15), dt.date(2021, 1, 15))],
                               "b date, d date")
    assert [r[0] for r in df.select(age_at("b", "d")).collect()] == [20, 70]


def test_plain_decimal_parsing(spark):
    vals = [" 7.2 ", "7,2", "<7.2", "", "pending", None, "-3", "12.50"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(parse_plain_decimal("v")).collect()]
    assert [None if g is None else float(g) for g in got] == [7.2, None, None, None, None, None, -3.0, 12.5]
