"""Compliance checks on small hand-built rows whose answers are worked out by hand."""

import datetime as dt
from decimal import Decimal

from betlake.plans.compliance import bet_pairs, excluded_accounts, withdrawal_turnover

DAY = dt.datetime(2025, 3, 10)


def at(days=0, hours=0, minutes=0, seconds=0):
    return DAY + dt.timedelta(days=days, hours=hours, minutes=minutes, seconds=seconds)


def test_each_deposit_and_wager_counts_for_the_next_withdrawal(spark):
    cash = spark.createDataFrame([
        ("d1", "p", 11, 1, 2, Decimal(100), at(0, 9)), ("d1", "p", 11, 1, 2, Decimal(100), at(0, 9)),  # a repeated row
        ("w2", "p", 11, 2, 2, Decimal(30), at(3, 12)), ("w1", "p", 11, 2, 2, Decimal(20), at(3, 12)),  # at one time
        ("d2", "p", 11, 1, 2, Decimal(50), at(3, 12)), ("d3", "p", 11, 1, 2, Decimal(70), at(3, 13)),
        ("d4", "p", 11, 1, 3, Decimal(999), at(3, 14)), ("w3", "p", 11, 2, 2, Decimal(60), at(3, 15)),
        ("d5", "p", 11, 1, 2, Decimal(5), at(9)), ("w4", "q", 11, 2, 2, Decimal(1), at(9)),
    ], "partner_transaction_id string, partner_player_id string, partner_id bigint, transaction_type_id int, "
       "transaction_status_id int, transaction_amount decimal(15,2), transaction_approval_date timestamp_ntz")
    ledger = spark.createDataFrame([
        (1, "p", 4, 1, Decimal(-150), at(1)), (2, "p", 4, 8, Decimal(-500), at(1)), (3, "p", 4, 1, Decimal(-10), at(3, 14)),
    ], "movement_id bigint, partner_player_id string, operation_type_id int, balance_type_id int, "
       "movement_amount decimal(15,2), fecha_operacion timestamp_ntz")
    got = {r.partner_transaction_id: (float(r.deposited), float(r.wagered), r.turnover, r.flagged)
           for r in withdrawal_turnover(cash, ledger).collect()}
    assert got == {"w1": (150, 150, 1.0, False), "w2": (0, 0, None, False), "w3": (70, 10, 10 / 70, True),
                   "w4": (0, 0, None, False)}


def test_exclusion_holds_for_all_accounts_of_a_person(spark):
    day = DAY.date()
    rows = spark.createDataFrame([
        (0, 1, 11, "1.234-5", day), (1, 1, 21, "12 345", None), (0, 2, 11, " - ", day), (0, 3, 11, "", None),
        (0, 4, 11, None, None), (0, 1, 11, "1.234-5", day), (2, 5, 32, "12345", day + dt.timedelta(days=-3)),
    ], "dw int, id bigint, partner int, national_id string, exclusion_date date")
    got = {(r.dw, r.player_id): (r.partner_player_id, (r.excluded_on - day).days, r.own_exclusion)
           for r in excluded_accounts(rows).collect()}
    assert got == {(0, 1): ("111", -3, True), (1, 1): ("211", -3, False), (2, 5): ("325", -3, True), (0, 2): ("112", 0, True)}


def test_pairs_meet_within_the_reach_in_either_order(spark):
    bets = []
    for event in range(6):
        bets += [(0, 1, event, at(event, 0, 59, 59)), (0, 2, event, at(event, 1, 9, 59)),  # ten minutes apart
                 (0, 3, event, at(event, 1, 20)),  # a second too late for player 2
                 (1, 2, event, at(event, 1))]  # another replica
    bets += [(0, 2, 0, at(0, 0, 55)), (0, 1, 77, at()), (0, 1, 78, at())]
    coupons = spark.createDataFrame([(dw, i, p, t) for i, (dw, p, _, t) in enumerate(bets)] * 2,
                                    "dw int, id bigint, player bigint, created_date timestamp_ntz")
    legs = spark.createDataFrame([(dw, i, e) for i, (dw, _, e, _) in enumerate(bets)] + [(0, 999, 1)],
                                 "dw int, coupon bigint, event bigint")
    assert [tuple(r) for r in bet_pairs(coupons, legs).collect()] == [(0, 1, 2, 6, 1.0)]
    assert bet_pairs(coupons, legs, min_events=7).isEmpty()
    assert bet_pairs(coupons.limit(0), legs).isEmpty()
