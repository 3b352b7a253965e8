"""Jobs on a few made-up rows whose answers were worked out by hand."""

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from betlake.operators import rows as row_sets
from betlake.plans import loads, risk, wagers, wallet
from betlake.sources.schemas import SCHEMAS

AS_OF = dt.date(2025, 7, 1)
T = dt.datetime


def lake_of(spark, **tables):
    """The landing tables with the given rows (dicts; what they leave out is null)."""
    def frame(name):
        names = SCHEMAS[name].fieldNames()
        rows = tables.get(name, [])
        assert all(set(r) <= set(names) for r in rows)
        return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMAS[name])
    return SimpleNamespace(spark=spark, table=frame, **{name: frame(name) for name in SCHEMAS})


def movement(i, player="11A1", op=4, amount="-5.00", at=T(2025, 3, 1, 9), vertical="Slots", balance=1):
    return dict(movement_id=i, partner_id=11, partner_player_id=player, service_legal_type=vertical, operation_type_id=op,
                balance_type_id=balance, movement_amount=Decimal(amount), fecha_operacion=at, loaded_at=at)


def punter(i, dw=0, partner=11, **more):
    return dict(dict(id=i, dw=dw, partner=partner, status=2, type=3, gender=1, created_date=T(2025, 1, 5), birth_date=dt.date(1990, 1, 1),
                     alias=f"p{i}", first_name="Ana"), **more)


def player_key(spark, partner, i):
    from betlake.functions.keys import tenant_key
    return spark.range(1).select(tenant_key(F.lit(partner), F.lit(i))).first()[0]


def test_stake_quantiles(spark):
    rows = [movement(i, amount=f"-{i}.00") for i in range(1, 201)]
    rows += [movement(900, amount="7.00"), movement(901, op=3, amount="9.00"), movement(902, vertical=None, amount="-4.00")]
    rows += [movement(902, vertical=None, amount="-4.00")]  # repeats count here
    got = {r.service_legal_type: r for r in wallet.stake_quantiles(lake_of(spark, ledger=rows).ledger).collect()}
    assert (got["Slots"].n, got[None].n, got["Slots"].mes) == (200, 2, "2025-03")
    for value, rank in zip((got["Slots"].p50, got["Slots"].p90, got["Slots"].p99), (100, 180, 198)):
        assert abs(value - rank) <= 2
    assert (got[None].p50, got[None].p99) == (4.0, 4.0)


def test_active_players_of_a_day(spark):
    rows = [movement(i, player=f"11A{i % 7}") for i in range(50)] + [movement(99, player="11A77", op=3)]
    rows += [movement(100, at=T(2025, 3, 2))]
    got = {str(r.dia): r.approx_players for r in wallet.active_players_daily(lake_of(spark, ledger=rows).ledger).collect()}
    assert got == {"2025-03-01": 7, "2025-03-02": 1}


def test_monthly_figures_count_copies_once(spark):
    one, two = movement(1), movement(2)  # equal but for their ids: two wagers
    pay = dict(partner_transaction_id="t1", partner_id=11, partner_player_id="11A1", transaction_type_id=1, transaction_status_id=2,
               transaction_amount=Decimal("20.00"), fecha=dt.date(2025, 3, 4))
    lake = lake_of(spark, ledger=[one, one, two], cash_transactions=[pay, pay, dict(pay, partner_transaction_id="t2"), dict(pay, partner_transaction_id="t3", transaction_status_id=1)])
    got, = wallet.monthly_activity(lake.ledger, lake.cash_transactions).collect()
    assert (got.wagers, got.stakes, got.deposits, got.activo) == (2, Decimal(10), Decimal(40), True)
    kpi, = wallet.tenant_kpis(lake.ledger, lake.cash_transactions).collect()
    assert (kpi.active_players, kpi.stakes, kpi.ggr, kpi.deposits) == (1, Decimal(10), Decimal(10), Decimal(40))
    assert wallet.cash_flow_pivot(lake.cash_transactions).first().n_deposits == 2


def sportsbook(**more):
    """A coupon of three legs in two competitions, staked with 10.00 and not settled."""
    at = T(2025, 6, 20, 12)
    tables = dict(
        punters=[punter(7)],
        coupons=[dict(id=50, dw=0, created_date=at, player=7, bet_type=3, type="COMBINADA", channel="web", room=1)],
        combinations=[dict(coupon=50, dw=0, resolution_date=None, size=3, odds=Decimal("6.5"), stake=Decimal("10.00"), status=3)],
        coupon_rows=[dict(id=500 + i, dw=0, coupon=50, event=i, live_betting=0, odds=Decimal("1.5"), provider=1) for i in (1, 2, 3)],
        sport_events=[dict(id=i, dw=0, competition=i // 3, start_date=at + dt.timedelta(days=1)) for i in (1, 2, 3)],
        wallet_operations=[dict(id=900, dw=0, event_reference=50, player=7, type=4)],
        wallet_movements=[dict(operation=900, dw=0, amount=Decimal("-10.00"), balance_type=1)])
    return dict(tables, **more)


def test_wager_fact_of_one_coupon(spark):
    tables = sportsbook()
    twice = {name: rows * 2 for name, rows in tables.items()}  # copies in every table change nothing
    other = {name: rows + [dict(r, dw=1) for r in rows] for name, rows in tables.items() if name != "punters"}  # ids of another replica
    for given in (tables, twice, dict(tables, **other)):
        got = wagers.fact(lake_of(spark, **given), AS_OF).orderBy("row_id").collect()
        assert [(r.row_id, r.cant_ap_evento, r.row_amount, r.diccionario_aadd) for r in got] == [
            (501, 2, Decimal("-3.33"), "0301030400"), (502, 2, Decimal("-3.33"), "0301030400"), (503, 1, Decimal("-3.33"), "0301030400")]
        assert {(r.fecha, r.evento_unico, r.bet_size) for r in got} == {(dt.date(2025, 6, 20), 0, 3)}


def test_a_cent_that_no_leg_carries(spark):
    got, = wagers.allocation_check(lake_of(spark, **sportsbook()), AS_OF).collect()
    assert (got.coupon_id, got.movement, got.allocated, got["diff"]) == (50, Decimal("-10.00"), Decimal("-9.99"), Decimal("-0.01"))
    whole = sportsbook(wallet_movements=[dict(operation=900, dw=0, amount=Decimal("-9.00"), balance_type=1)])
    assert wagers.allocation_check(lake_of(spark, **whole), AS_OF).isEmpty()


def test_more_legs_make_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(row_sets, "ROWS_PER_TASK", 2, raising=False)
    one = sportsbook()
    many = lambda name, *ids: [dict(r, **{c: 1000 * i + r[c] for c in ids}) for i in range(100) for r in one[name]]
    lake = lake_of(spark, **dict(one, coupons=many("coupons", "id"), combinations=many("combinations", "coupon"), coupon_rows=many("coupon_rows", "id", "coupon"),
                                 wallet_operations=many("wallet_operations", "id", "event_reference"), wallet_movements=many("wallet_movements", "operation")))
    sizes = [r["count"] for r in wagers.fact_rows(lake, resolucion=AS_OF).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 300 and max(sizes) <= 24  # 150 tasks for the 100 coupons of three legs
    assert wagers.allocation_check(lake, AS_OF).count() == 100


def test_observed_codes(spark):
    codes = spark.createDataFrame([("0301050401",), ("0301050401",), ("9944990300",), (None,)], "diccionario_aadd string")
    got = {r.diccionario_aadd: tuple(r)[1:] for r in wagers.observed_dictionary(codes).collect()}
    assert got == {"0301050401": (3, "COMBINADA", 1, "Efectivo", 5, "Ganada", 4, 4, "Apuesta", 1, "Live"),
                   "9944990300": (99, "REVISAR", 44, "Bono de FreeBets", 99, "REVISAR", None, 3, "Premio", 0, "Prematch")}
