"""Column expressions on hand-built edge rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from betlake.functions.keys import decode_part, tenant_key, two_digit_code
from betlake.functions.labels import age_band, age_years, band, channel_label, proper_case, safe_pct, settlement_status


def test_tenant_key_and_codes(spark):
    df = spark.createDataFrame([(11, 7, 1, 3, 2), (46, 1000, None, 3, 2), (21, 5, 100, 3, 2), (21, 5, -1, 3, 2)],
                               "p int, i bigint, g int, t int, s int")
    rows = df.select(tenant_key("p", "i").alias("k"), two_digit_code("g", "t", "s").alias("c")).collect()
    assert [(r.k, r.c) for r in rows] == [("117", "010302"), ("461000", None), ("215", None), ("215", None)]
    dec = spark.createDataFrame([("0103040401",)], "c string").select(
        *[decode_part("c", i).alias(f"p{i}") for i in range(1, 6)]).first()
    assert tuple(dec) == (1, 3, 4, 4, 1)


def test_age_bands_edges(spark):
    as_of = dt.date(2025, 7, 1)
    births = [None, dt.date(2008, 7, 2), dt.date(2007, 7, 1), dt.date(1957, 7, 2), dt.date(1957, 7, 1), dt.date(1900, 1, 1)]
    df = spark.createDataFrame([(b,) for b in births], "b date")
    rows = df.select(age_years("b", as_of).alias("a")).select("a", age_band("a").alias("band")).collect()
    assert [r.band for r in rows] == ["No Aplica", "No Aplica", "18 a 22", "58 a 67", "68 o más", "68 o más"]


def test_band_scores_on_edges(spark):
    df = spark.createDataFrame([(9,), (10,), (19,), (20,), (29,), (30,)], "n int")
    assert [r.r for r in df.select(band("n", [9, 19, 29], [1, 2, 4], 5).alias("r")).collect()] == [1, 2, 2, 4, 4, 5]
    m = spark.createDataFrame([(Decimal("10000.00"),), (Decimal("10000.01"),), (Decimal("43500.00"),), (Decimal("43500.01"),)],
                              "x decimal(25,2)")
    res = band("x", [Decimal("10000.00"), Decimal("43500.00")], [2, 4], 5)
    assert [r.r for r in m.select(res.alias("r")).collect()] == [2, 4, 4, 5]


def test_channel_and_case(spark):
    df = spark.createDataFrame([("X_MOBILE",), ("WEB_DESKTOP",), ("web",), ("API",), (None,)], "c string")
    sens = [r.x for r in df.select(channel_label("c").alias("x")).collect()]
    insens = [r.x for r in df.select(channel_label("c", case_sensitive=False).alias("x")).collect()]
    assert sens == ["MOBILE", "WEB", "revisar", "revisar", "revisar"]
    assert insens == ["MOBILE", "WEB", "WEB", "revisar", "revisar"]
    seg = spark.createDataFrame([(" ORO ",), ("oro",), (None,)], "s string")
    assert [r.v for r in seg.select(proper_case("s").alias("v")).collect()] == ["Oro", "Oro", None]


def test_safe_pct_rounds_half_up(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("8.00")), (Decimal("0.00"), Decimal("0.00")),
                                (Decimal("2.00"), Decimal("3.00"))], "a decimal(25,2), t decimal(25,2)")
    assert [r.p for r in df.select(safe_pct("a", "t").alias("p")).collect()] == [
        Decimal("12.50"), Decimal("0.00"), Decimal("66.67")]


def test_settlement_status_cases(spark):
    as_of = dt.date(2025, 7, 1)
    rows = [(dt.datetime(2025, 6, 30, 23, 0), None), (dt.datetime(2025, 7, 1, 5, 0), None),
            (dt.datetime(2025, 7, 3), dt.datetime(2025, 6, 1)), (None, dt.datetime(2025, 7, 1, 0, 0)),
            (None, dt.datetime(2025, 6, 30)), (None, None)]
    df = spark.createDataFrame(rows, "r timestamp_ntz, s timestamp_ntz")
    got = [x.v for x in df.select(settlement_status("r", "s", as_of).alias("v")).collect()]
    assert got == ["Resuelta", "Pendiente", "No Saldada", "Pendiente", "No Saldada", "No Saldada"]
