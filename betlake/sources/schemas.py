"""Declared schemas of the raw landing tables.

Every reader checks the physical file schema against these before any job runs, so a replica that
drifted (renamed column, widened type) fails at read time with a clear message instead of producing
wrong numbers later.
"""

from __future__ import annotations

from pyspark.sql import types as T

I, L, S = T.IntegerType(), T.LongType(), T.StringType()
TS, D = T.TimestampNTZType(), T.DateType()
MONEY, ODDS = T.DecimalType(15, 2), T.DecimalType(10, 4)


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    # legacy sportsbook, one copy per replica, tagged by `dw`
    "punters": _schema(
        ("id", L), ("dw", I), ("partner", I), ("status", I), ("type", I), ("gender", I),
        ("created_date", TS), ("birth_date", D), ("affiliate", I), ("source", I), ("alias", S),
        ("first_name", S), ("middle_name", S), ("last_name", S), ("national_id", S), ("email", S),
        ("phone", S), ("address", S), ("zip_code", S), ("city", S), ("country", I), ("state", I),
        ("exclusion_date", D), ("password", S)),
    "sport_events": _schema(
        ("id", L), ("dw", I), ("competition", L), ("start_date", TS), ("estimated_end_date", TS)),
    "coupons": _schema(
        ("id", L), ("dw", I), ("created_date", TS), ("player", L), ("bet_type", I), ("type", S),
        ("channel", S), ("room", I)),
    "combinations": _schema(
        ("coupon", L), ("dw", I), ("resolution_date", TS), ("size", I), ("odds", ODDS),
        ("stake", MONEY), ("status", I)),
    "coupon_rows": _schema(
        ("id", L), ("dw", I), ("coupon", L), ("event", L), ("live_betting", I), ("market", S),
        ("bet_offer_description", S), ("odds", ODDS), ("provider", I)),
    "wallet_operations": _schema(
        ("id", L), ("dw", I), ("event_reference", L), ("player", L), ("type", I)),
    "wallet_movements": _schema(
        ("operation", L), ("dw", I), ("amount", MONEY), ("balance_type", I)),
    "login_ips": _schema(
        ("player", L), ("dw", I), ("created_date", TS), ("ip_address", S)),
    # tenant-wide wallet
    "ledger": _schema(
        ("movement_id", L), ("partner_id", L), ("partner_player_id", S), ("service_legal_type", S),
        ("operation_type_id", I), ("balance_type_id", I), ("movement_amount", MONEY),
        ("fecha_operacion", TS), ("loaded_at", TS)),
    "cash_transactions": _schema(
        ("partner_transaction_id", S), ("partner_id", L), ("partner_player_id", S),
        ("FTD_partner_transaction_id", S), ("FTD_approval_date", TS), ("transaction_type_id", I),
        ("transaction_status_id", I), ("transaction_amount", MONEY),
        ("transaction_approval_date", TS), ("transaction_sent_date", TS), ("fecha", D)),
    "wallet_balances": _schema(
        ("partner_player_id", S), ("balance_type_id", I), ("balance_amount", MONEY)),
    "vip_list": _schema(("instance", S), ("player_ref", S), ("segment", S)),
}

# The legacy sportsbook tables that exist once per replica.
REPLICA_TABLES = ("punters", "sport_events", "coupons", "combinations", "coupon_rows",
                  "wallet_operations", "wallet_movements", "login_ips")


class SchemaMismatch(ValueError):
    """A table's physical schema lacks a declared column or stores it with another type."""


def check_schema(name: str, actual: T.StructType) -> None:
    """Raise SchemaMismatch unless every declared column exists with the declared type."""
    want = SCHEMAS[name]
    have = {f.name.lower(): f.dataType for f in actual.fields}
    problems = []
    for f in want.fields:
        got = have.get(f.name.lower())
        if got is None:
            problems.append(f"missing column {f.name}")
        elif got != f.dataType:
            problems.append(f"{f.name}: expected {f.dataType.simpleString()}, found {got.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
