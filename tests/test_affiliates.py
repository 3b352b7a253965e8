"""Affiliate enrichment: keys, one row per account, names and new-versus-loyal flag."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import types as T

from betlake.plans.affiliates import AFFILIATE_COLUMNS, enrich
from betlake.sources.schemas import SCHEMAS

AFF_SCHEMA = T.StructType([
    T.StructField("partner_id", T.LongType()), T.StructField("affiliate_id", T.LongType()),
    T.StructField("source_id", T.LongType()), T.StructField("nombre_affiliate", T.StringType()),
    T.StructField("nombre_source", T.StringType()), T.StructField("tipo_afiliador", T.StringType()),
    T.StructField("tipo_tabla", T.StringType()), T.StructField("fecha_contrato", T.DateType()),
    T.StructField("activo", T.IntegerType())])


def _punter(pid, dw, partner, created, affiliate, source, status=2, ptype=3):
    row = dict.fromkeys(SCHEMAS["punters"].fieldNames())
    row.update(id=pid, dw=dw, partner=partner, status=status, type=ptype, created_date=created,
               affiliate=affiliate, source=source, alias=f"u{pid}", first_name="Ana", country=1)
    return tuple(row[c] for c in SCHEMAS["punters"].fieldNames())


D = dt.datetime
# Made-up accounts and affiliate rows for the test.
PUNTERS = [
    _punter(1, 0, 11, D(2024, 3, 1, 10), 12, 345),      # registered after the contract: new
    _punter(2, 0, 11, D(2023, 1, 1, 10), 12, 345),      # before the contract: loyal
    _punter(3, 0, 11, D(2024, 1, 1, 0), 12, 345),       # on the contract date: new
    _punter(3, 0, 11, D(2024, 1, 1, 0), 12, 345),       # the same account repeated
    _punter(4, 0, 14, D(2024, 5, 1), 7, None),          # no source: no key
    _punter(5, 0, 14, D(2024, 5, 1), None, 9),          # no affiliate: no key
    _punter(6, 1, 21, D(2024, 5, 1), 40, 1),            # influencer: linked, no flag
    _punter(7, 1, 21, D(2024, 5, 1), 41, 1),            # affiliate only inactive
    _punter(8, 1, 21, D(2024, 5, 1), 42, 2),            # key repeated in the table: latest contract
    _punter(9, 1, 21, D(2024, 5, 1), 43, 3),            # no such affiliate row
    _punter(10, 1, 21, D(2024, 5, 1), 44, 4),           # contract date unknown
    _punter(11, 0, 11, D(2024, 5, 1), 12, 345, status=1),  # staff account: not a player
    _punter(12, 2, 32, D(2024, 5, 1), 123456, 1),       # wider than five digits
]
AFFILIATES = [
    (11, 12, 345, "Afiliado Norte", "Banner", "CPA", "Afiliador", dt.date(2024, 1, 1), 1),
    (21, 40, 1, "Ana Streams", "Video", "Revenue Share", "Influencer", dt.date(2024, 1, 1), 1),
    (21, 41, 1, "Cerrado", "Banner", "CPA", "Afiliador", dt.date(2020, 1, 1), 0),
    (21, 42, 2, "Contrato septiembre", "Mail", "CPA", " afiliador ", dt.date(2024, 9, 1), 1),
    (21, 42, 2, "Contrato abril", "Mail", "CPA", "Afiliador", dt.date(2024, 4, 1), 1),
    (21, 44, 4, "Sin fecha", "Mail", "CPA", "Afiliador", None, 1),
    (32, 123456, 1, "Ancho", "Web", "CPA", "Afiliador", dt.date(2020, 1, 1), 1),
]


def _expected():
    """Spelled out by hand from the rows above."""
    rows = [
        ("111", 11, 0, 1, 345, 1100012, 110001200000345, "Nuevo", "Es Afiliado", "Afiliado Norte", "Banner", "CPA"),
        ("112", 11, 0, 2, 345, 1100012, 110001200000345, "Fidelizado", "Es Afiliado", "Afiliado Norte", "Banner", "CPA"),
        ("113", 11, 0, 3, 345, 1100012, 110001200000345, "Nuevo", "Es Afiliado", "Afiliado Norte", "Banner", "CPA"),
        ("144", 14, 0, 4, 0, 1400007, None, None, None, None, None, None),
        ("145", 14, 0, 5, 9, None, None, None, None, None, None, None),
        ("216", 21, 1, 6, 1, 2100040, 210004000000001, None, "Es Afiliado", "Ana Streams", "Video", "Revenue Share"),
        ("217", 21, 1, 7, 1, 2100041, 210004100000001, None, None, None, None, None),
        ("218", 21, 1, 8, 2, 2100042, 210004200000002, "Fidelizado", "Es Afiliado", "Contrato septiembre", "Mail", "CPA"),
        ("219", 21, 1, 9, 3, 2100043, 210004300000003, None, None, None, None, None),
        ("2110", 21, 1, 10, 4, 2100044, 210004400000004, None, "Es Afiliado", "Sin fecha", "Mail", "CPA"),
        ("3212", 32, 2, 12, 1, 32123456, 3212345600000001, "Nuevo", "Es Afiliado", "Ancho", "Web", "CPA"),
    ]
    return pd.DataFrame(rows, columns=[
        "partner_player_id", "partner_id", "dw", "player_id", "player_source_id", "partner_affiliate_id",
        "partner_affiliate_source_id", "control_afiliador", "es_afiliado", "afiliador", "source", "tipo_afiliador"])


@pytest.fixture(scope="module")
def frames(spark):
    return (spark.createDataFrame(PUNTERS, SCHEMAS["punters"]), spark.createDataFrame(AFFILIATES, AFF_SCHEMA))


def test_enrichment_matches_hand_result(frames):
    punters, affiliates = frames
    got = enrich(punters, affiliates).toPandas()
    want = _expected()
    cols = list(want.columns)
    a = got[cols].sort_values("player_id").reset_index(drop=True).astype(object).where(lambda d: d.notna(), None)
    b = want.sort_values("player_id").reset_index(drop=True).astype(object).where(lambda d: d.notna(), None)
    assert a.values.tolist() == b.values.tolist()


def test_repeated_key_rows_do_not_multiply_accounts(frames):
    punters, affiliates = frames
    doubled = affiliates.unionByName(affiliates)
    got = enrich(punters, doubled)
    assert got.count() == got.select("dw", "player_id").distinct().count() == len(_expected())


def test_affiliate_columns_are_declared():
    assert AFF_SCHEMA.fieldNames() == AFFILIATE_COLUMNS
