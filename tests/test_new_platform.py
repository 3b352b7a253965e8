"""New-platform jobs on small hand-built tables: wallet rows split over selections, player keys of
the migrated bookmaker, the player dimension and the merge of a migrated tenant."""

import datetime as dt
from dataclasses import fields, replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from betlake.operators import rows as row_sets
from betlake.plans import new_platform as npf
from betlake.plans.wagers import fact
from betlake.sources.lake import Lake

UTC = dt.datetime


@pytest.fixture(scope="module")
def platform(spark):
    users = spark.createDataFrame([
        # id, bookmaker, legacy id, local_register, backoffice, services, city, username, first, middle, last,
        # email, phone, address, postcode, gender, birth, created (UTC), reseller
        (1, 101, None, "0", "0", "0", 7, "ana1", "Ana", None, "Uno", "a@x.example", "111", "Calle 1", "1000", 1,
         dt.date(1990, 5, 1), UTC(2024, 1, 2, 2, 30, 0, 500000), None),
        (2, 88, "55", "0", "0", "0", None, "bea2", "Bea", "Luz", "Dos", None, None, "Calle 2", "2000", 2,
         dt.date(2000, 1, 1), UTC(2024, 3, 1, 12, 0), 9),
        (3, 88, None, "0", "0", "0", None, "cid3", "Cid", None, "Tres", "c@x.example", "333", None, None, 3,
         None, UTC(2024, 3, 5, 12, 0), None),
        # a back-office account: never a player
        (4, 101, None, "0", "1", "0", None, "ops4", "Ops", None, "Cuatro", None, None, None, None, 1,
         None, UTC(2024, 1, 1), None),
    ], "id long, bookmaker_id long, legacy_player_id string, local_register string, is_backoffice string, "
       "is_services string, city_id long, username string, first_name string, middle_name string, "
       "last_name string, email string, mobile_phone string, address1 string, postcode string, gender_id int, "
       "birth_date date, created_at timestamp_ntz, referrer_reseller_id long")
    bookmakers = spark.createDataFrame([(101, 11), (88, 46)], "bookmaker_id long, partner int")
    tickets = spark.createDataFrame([
        (10, 1, 101, 100, 1, Decimal("100.00"), 4),
        (20, 1, 101, 200, 2, Decimal("50.00"), 2),
        (30, 2, 88, None, 3, Decimal("30.00"), 3),
        (40, 4, 101, None, 1, Decimal("10.00"), 4),
    ], "id long, user_id long, bookmaker_id long, login_activity_id long, ticket_type_id int, "
       "total_amount decimal(15,2), ticket_status_id int")
    bets = spark.createDataFrame([
        # paying bet with bonus over two selections
        (1, 10, 1, Decimal("100.00"), Decimal("20.00"), Decimal("250.00"), 2.5, UTC(2024, 2, 1, 2, 0),
         UTC(2024, 2, 3, 15, 0)),
        # void bet: no wallet rows
        (2, 20, 8, Decimal("50.00"), None, Decimal("75.00"), 1.5, UTC(2024, 2, 1, 10, 0), None),
        # lost bet without selections: one cash stake row, no prize
        (3, 30, 4, Decimal("30.00"), None, Decimal("90.00"), 3.0, UTC(2024, 2, 2, 10, 0), UTC(2024, 2, 4, 10, 0)),
        # bet of the back-office account
        (4, 40, 1, Decimal("10.00"), None, Decimal("20.00"), 2.0, UTC(2024, 2, 2, 10, 0), UTC(2024, 2, 4, 10, 0)),
    ], "id long, ticket_id long, result_status_id int, amount decimal(14,2), bonus_user_amount decimal(14,2), "
       "potential_payment decimal(14,2), total_odd double, created_at timestamp_ntz, settled_at timestamp_ntz")
    bet_selections = spark.createDataFrame([(1, 500), (1, 501), (4, 502)], "bet_id long, selection_id long")
    selections = spark.createDataFrame([(500, 900), (501, 901), (502, 902)], "id long, market_id long")
    markets = spark.createDataFrame([(900, "1X2", 70), (901, "OU", 71), (902, "1X2", 70)],
                                    "id long, code string, fixture_id long")
    fixtures = spark.createDataFrame([(70, UTC(2024, 2, 1, 1, 0)), (71, UTC(2024, 2, 5, 1, 0))],
                                     "id long, start_at timestamp_ntz")
    logins = spark.createDataFrame([(100, 1, "desktop browser", UTC(2024, 2, 1), None)],
                                   "id long, user_id long, device_type string, created_at timestamp_ntz, ip string")
    return npf.NewPlatform(bets=bets, tickets=tickets, users=users, bet_selections=bet_selections,
                           selections=selections, markets=markets, fixtures=fixtures, login_activities=logins,
                           bookmakers=bookmakers)


def test_local_time_moves_to_business_zone_and_cuts_seconds(spark):
    got = spark.createDataFrame([(UTC(2024, 2, 1, 2, 0, 30, 900000),)], "t timestamp_ntz") \
        .select(npf.local_time("t").alias("l")).first()["l"]
    assert got == dt.datetime(2024, 1, 31, 23, 0, 30)


def test_wager_rows_split_each_bet_over_its_selections(platform):
    rows = npf.wager_rows(platform).collect()
    got = sorted((r["row_id"], r["event_id"], r["balance_type_id"], r["operation_type_id"], r["row_amount"],
                  r["fecha"]) for r in rows)
    d1, d3, d2 = dt.date(2024, 1, 31), dt.date(2024, 2, 3), dt.date(2024, 2, 2)
    expected = sorted([
        # bet 1: cash stake 80, cash prize 250 * 0.8, bonus stake 20, bonus prize 250 * 0.2; halves per selection
        (1, 500, 1, 4, Decimal("-40.00"), d1), (1, 501, 1, 4, Decimal("-40.00"), d1),
        (1, 500, 1, 3, Decimal("100.00"), d3), (1, 501, 1, 3, Decimal("100.00"), d3),
        (1, 500, 8, 4, Decimal("-10.00"), d1), (1, 501, 8, 4, Decimal("-10.00"), d1),
        (1, 500, 8, 3, Decimal("25.00"), d3), (1, 501, 8, 3, Decimal("25.00"), d3),
        # bet 3: the whole stake on one row without a selection
        (3, None, 1, 4, Decimal("-30.00"), d2),
    ], key=str)
    assert sorted(got, key=str) == expected


def test_more_selections_make_more_tasks_not_larger_ones(spark, platform, monkeypatch):
    monkeypatch.setattr(row_sets, "ROWS_PER_TASK", 2, raising=False)
    ids = spark.range(1000, 1300)
    many = replace(platform, tickets=platform.tickets.where("id = 10").drop("id").crossJoin(ids),
                   bets=platform.bets.where("id = 1").drop("id", "ticket_id").crossJoin(ids.withColumn("ticket_id", F.col("id"))),
                   bet_selections=ids.select(F.col("id").alias("bet_id"), F.lit(500).cast("long").alias("selection_id")))
    sizes = [r["count"] for r in npf.wager_rows(many).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1200 and max(sizes) <= 48  # 150 tasks for 300 tickets of four rows


def test_wager_rows_keys_live_flag_and_channel(platform):
    rows = {(r["row_id"], r["event_id"], r["operation_type_id"], r["balance_type_id"]): r
            for r in npf.wager_rows(platform).collect()}
    r = rows[(1, 500, 4, 1)]
    assert r["partner_player_id"] == "111"
    assert r["partner_event_id"] == "11500"
    assert r["live_betting_id"] == 1  # placed after the fixture started
    assert rows[(1, 501, 4, 1)]["live_betting_id"] == 0
    assert r["coupon_channel"] == "WEB"
    assert r["bet_size"] == 2
    assert r["bet_type_id"] == 1
    r3 = rows[(3, None, 4, 1)]
    # migrated player keeps the legacy id; ticket type 3 is bet type 4
    assert r3["partner_player_id"] == "4655"
    assert r3["bet_type_id"] == 4
    assert r3["coupon_channel"] == "revisar"
    assert r3["live_betting_id"] == 0
    assert r3["resolucion"] == "Resuelta"


def test_player_dimension_keys_like_the_legacy_dimension(spark, platform):
    countries = spark.createDataFrame([(1, "AR")], "id long, code string")
    states = spark.createDataFrame([(3, "Cordoba", 1)], "id long, code string, country_id long")
    cities = spark.createDataFrame([(7, "Rio Cuarto", 3)], "id long, code string, state_id long")
    # made-up affiliates of tenant 11's source 9: an inactive one, and two of which the later contract counts
    affiliates = spark.createDataFrame(
        [(11, 5, 9, "Old", "S9", "CPA", "Afiliador", dt.date(2020, 1, 1), 1), (11, 6, 9, "Ana", "S9", "CPA", "Afiliador", dt.date(2024, 1, 2), 1),
         (11, 7, 9, "Off", "S9", "CPA", "Afiliador", dt.date(2024, 9, 9), 0), (46, 8, 9, "Flu", "S9", "CPA", "Influencer", dt.date(2020, 1, 1), 1)],
        "partner_id long, affiliate_id long, source_id long, nombre_affiliate string, nombre_source string, tipo_afiliador string, "
        "tipo_tabla string, fecha_contrato date, activo int")
    platform = replace(platform, users=platform.users.withColumn("referrer_reseller_id", F.when(F.col("id") < 3, 9)))
    d = {r["player_id"]: r for r in npf.player_dimension(platform, countries, states, cities, affiliates,
                                                         dt.date(2025, 1, 1)).collect()}
    flags = lambda r: (r["afiliador"], r["partner_affiliate_id"], r["es_afiliado"], r["control_afiliador"])
    assert flags(d[1]) == ("Ana", 1100006, "Es Afiliado", "Fidelizado")  # registered a day before the contract
    assert flags(d[2]) == ("Flu", 4600008, None, None) and flags(d[3]) == (None, None, None, None)
    assert set(d) == {1, 2, 3}
    assert d[1]["partner_player_id"] == "111"
    assert d[2]["partner_player_id"] == "4655"
    assert d[3]["partner_player_id"] == "468800000003"
    assert (d[1]["player_city"], d[1]["player_state"], d[1]["player_country"]) == ("Rio Cuarto", "Cordoba", "AR")
    assert d[2]["player_city"] is None
    assert d[1]["sexo"] == 2 and d[2]["sexo"] == 1 and d[3]["sexo"] == 3
    assert d[1]["edad"] == 34
    assert d[1]["fecha_registro"] == dt.datetime(2024, 1, 1, 23, 30, 0)
    assert d[1]["camada_registro"] == "2024-01"
    assert d[2]["nombre"] == "Bea Luz"


def test_reconcile_prefers_new_contacts_and_appends_unseen(spark):
    cols = "partner_player_id string, partner_id int, player_alias string, email string, phone string, " \
           "address string, zip_code string, nombre string"
    legacy = spark.createDataFrame([
        ("4655", 46, "old55", "old@x.example", "999", "Vieja 1", "Z1", "Bea"),
        ("4656", 46, "old56", "o56@x.example", "956", "Vieja 2", "Z2", "Dan"),
        ("1155", 11, "t11", "t@x.example", "111", "Otra 1", "Z3", "Eva"),
    ], cols)
    new = spark.createDataFrame([
        # phone missing on the platform: the legacy phone stays; zip code comes from the platform only
        ("4655", 46, "bea2", "new@x.example", None, "Nueva 1", None, "Bea Luz"),
        ("468800000003", 46, "cid3", "c@x.example", "333", None, "P3", "Cid"),
        # another tenant's platform rows are not merged
        ("1155", 11, "zzz", "zzz@x.example", "000", "Z", "Z", "Zoe"),
    ], cols)
    out = {r["partner_player_id"]: r for r in npf.reconcile_migrated(legacy, new, 46).collect()}
    assert set(out) == {"4655", "4656", "1155", "468800000003"}
    assert (out["4655"]["player_alias"], out["4655"]["email"], out["4655"]["phone"], out["4655"]["address"],
            out["4655"]["zip_code"], out["4655"]["nombre"]) == ("bea2", "new@x.example", "999", "Nueva 1", None, "Bea")
    assert out["4656"]["email"] == "o56@x.example" and out["4656"]["zip_code"] == "Z2"
    assert out["1155"]["player_alias"] == "t11"
    assert out["468800000003"]["nombre"] == "Cid" and out["468800000003"]["partner_id"] == 46


def test_with_legacy_appends_by_name(spark, platform):
    new = npf.wager_rows(platform)
    both = npf.with_legacy(new.select(*reversed(new.columns)), new)
    assert both.count() == 2 * new.count()
    assert both.where(F.col("row_id").isNull()).count() == 0


def test_fact_goes_on_without_the_platform_and_says_so(spark, platform, data_root, tmp_path):
    lake = Lake(spark, f"{data_root}/sf0.001")
    alone, missing = npf.fact_over_systems(lake, str(tmp_path / "nowhere"))
    assert missing == [f.name for f in fields(npf.NewPlatform)]
    n = alone.count()
    assert n == fact(lake).count() > 0
    for f in fields(npf.NewPlatform):
        getattr(platform, f.name).write.parquet(str(tmp_path / f"{f.name}.parquet"))
    both, missing = npf.fact_over_systems(lake, str(tmp_path))
    assert missing == [] and both.count() == n + npf.wager_rows(platform).count()


def test_long_user_ids_keep_distinct_keys(spark):
    from pyspark.sql import functions as F
    from betlake.plans.new_platform import MIGRATED_BOOKMAKER, player_local_id
    rows = spark.createDataFrame([(i, MIGRATED_BOOKMAKER, None) for i in (7, 1234567891, 1234567892)], "u long, b int, l string")
    got = [r[0] for r in rows.select(player_local_id(F.col("u"), F.col("b"), F.col("l"))).collect()]
    assert got == [f"{MIGRATED_BOOKMAKER}{x}" for x in ("00000007", "1234567891", "1234567892")]
