"""Player dimension jobs: base attributes, wager mix, activity dates, cohort, VIP and publishing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betlake.functions.keys import month_key, tenant_key, two_digit_code
from betlake.functions.labels import age_band, age_years, full_name, proper_case, safe_pct
from betlake.operators.rows import drop_copies, duplicate_keys, exclude_duplicate_keys, first_by, one_row_per_key
from betlake.plans.common import DEFAULT_AS_OF, as_date, default_run_ts, dsum
from betlake.plans.wallet import APPROVED, CASH, DEPOSIT, WAGER, WITHDRAWAL, deposit_cohort
from betlake.sources.lake import Lake
from betlake.sources.store import StoredTable

PLAYER_TYPE, STAFF_STATUS = 3, 1
SPORTS, LIVE_CASINO, SLOTS = "Apuestas Deportivas", "Casino Vivo", "Slots"


def ordinary_punters(punters: DataFrame) -> DataFrame:
    """Player accounts only: type 3 (players) and not status 1 (staff and test)."""
    return punters.where((F.col("type") == PLAYER_TYPE) & (F.col("status") != STAFF_STATUS))


# ---------------------------------------------------------------- base dimension
# Account columns the base rows are built from; the rest (addresses, tokens, ...) is never read.
BASE_COLUMNS = ["dw", "id", "partner", "status", "type", "gender", "created_date", "birth_date", "alias",
                "first_name", "middle_name", "last_name", "exclusion_date"]
CONTACT_COLUMNS = ["email", "phone", "address", "zip_code"]


def _accounts(punters: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Ordinary accounts, one row per (dw, id), with the base columns (plus ``extra``) only.

    Projecting before the per-key pick lets the scan prune every other column.
    """
    keep = set(BASE_COLUMNS) | set(extra or [])
    cols = [c for c in punters.columns if c in keep]
    return one_row_per_key(ordinary_punters(punters).select(*cols), ["dw", "id"])


def _base_rows(p: DataFrame, as_of, extra: list[str] | None = None) -> DataFrame:
    edad = age_years("birth_date", as_of)
    return p.select(
        tenant_key("partner", "id").alias("partner_player_id"),
        F.col("partner").alias("partner_id"), "dw", F.col("id").alias("player_id"),
        F.col("alias").alias("player_alias"), F.col("status").alias("player_status_id"),
        F.col("type").alias("player_type_id"), full_name("first_name", "middle_name").alias("nombre"),
        F.col("last_name").alias("apellido"), F.col("birth_date").alias("fecha_nacimiento"),
        edad.alias("edad"), age_band(edad).alias("rango_edad"),
        F.col("created_date").alias("fecha_registro"), month_key("created_date").alias("camada_registro"),
        F.col("exclusion_date").alias("fecha_exclusion"),
        two_digit_code("gender", "type", "status").alias("relacion_diccionario_g_t_s"), *(extra or []))


def base_legacy(punters: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Base player rows of the legacy replicas: one per (dw, id), with key, identity, age and band."""
    return _base_rows(_accounts(punters), as_of)


def base_with_contacts(punters: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Base rows plus the contact columns a tenant migration may update."""
    return _base_rows(_accounts(punters, CONTACT_COLUMNS), as_of, CONTACT_COLUMNS)


def player_base_legacy(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return base_legacy(Lake(spark, base).punters, as_of)


def duplicate_player_keys(punters: DataFrame) -> DataFrame:
    """Player keys held by more than one distinct ordinary account row."""
    rows = drop_copies(ordinary_punters(punters)).withColumn("partner_player_id", tenant_key("partner", "id"))
    return duplicate_keys(rows, ["partner_player_id"])


def player_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_player_keys(Lake(spark, base).punters)


def age_band_report(punters: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Players per tenant and age band; 'No Aplica' collects those outside every band."""
    return (base_legacy(punters, as_of).groupBy("partner_id", "rango_edad")
            .agg(F.count(F.lit(1)).alias("players")))


def player_age_band_report(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return age_band_report(Lake(spark, base).punters, as_of)


# ---------------------------------------------------------------- player code dictionary
def code_dictionary(punters: DataFrame) -> DataFrame:
    """Every gender x type x status combination of the observed values, with its six-digit code.

    The three domains are the distinct values 0..99 (wider values cannot be coded), at most 100
    each, so the product is built by exploding three bounded sets rather than by a cross join.
    """
    def dom(c):
        return F.array_sort(F.collect_set(F.when(F.col(c).between(0, 99), F.col(c))))
    doms = punters.agg(dom("gender").alias("g"), dom("type").alias("t"), dom("status").alias("s"))
    out = (doms.select(F.explode("g").alias("gender"), "t", "s")
           .select("gender", F.explode("t").alias("player_type"), "s")
           .select("gender", "player_type", F.explode("s").alias("player_status")))
    return out.select(two_digit_code("gender", "player_type", "player_status").alias("relacion_player_g_t_s"),
                      "gender", "player_type", "player_status")


def player_dictionary(spark: SparkSession, base: str) -> DataFrame:
    return code_dictionary(Lake(spark, base).punters)


# ---------------------------------------------------------------- VIP list
def _vip_refs(vip: DataFrame) -> DataFrame:
    ref = F.trim(F.col("player_ref"))
    digits = ref.rlike("^[0-9]+$")
    dw = F.when(F.col("instance").isin("DW0", "DW1", "DW2", "DW3"),
                F.substring(F.col("instance"), 3, 1).cast("int"))
    stripped = F.regexp_replace(ref, "^0+(?=[0-9])", "")
    return vip.select("*", dw.alias("_dw"), digits.alias("_numeric"),
                      F.when(digits, stripped.try_cast("bigint")).alias("_id"))


def vip_segment(vip: DataFrame, punters: DataFrame) -> DataFrame:
    """Hand-kept VIP segment per matched player (replica + local id, padding ignored)."""
    accounts = punters.select("dw", "id", "partner").distinct()
    refs = _vip_refs(vip).where(F.col("_id").isNotNull() & F.col("_dw").isNotNull())
    m = refs.join(accounts, (refs["_dw"] == accounts["dw"]) & (refs["_id"] == accounts["id"]))
    return (m.groupBy(accounts["dw"], accounts["id"], accounts["partner"])
            .agg(F.min(proper_case(F.col("segment"))).alias("VIP"))
            .select(tenant_key("partner", "id").alias("partner_player_id"), "dw",
                    F.col("id").alias("player_id"), "VIP"))


def player_vip_segment(spark: SparkSession, base: str) -> DataFrame:
    lake = Lake(spark, base)
    return vip_segment(lake.vip_list, lake.punters)


def vip_unmatched(vip: DataFrame, punters: DataFrame) -> DataFrame:
    """VIP list rows (repeats kept) matching no account, with the reason."""
    accounts = punters.select(F.col("dw").alias("_dw"), F.col("id").alias("_id")).distinct()
    refs = _vip_refs(vip)
    unmatched = refs.join(accounts, ["_dw", "_id"], "left_anti")
    reason = (F.when(~F.col("_numeric") | F.col("_numeric").isNull(), "not_numeric")
              .when(F.col("_dw").isNull(), "bad_instance").otherwise("no_player"))
    return unmatched.select("instance", "player_ref", "segment", reason.alias("reason"))


def vip_list_unmatched(spark: SparkSession, base: str) -> DataFrame:
    lake = Lake(spark, base)
    return vip_unmatched(lake.vip_list, lake.punters)


# ---------------------------------------------------------------- wager profile from the ledger
def wager_profile(ledger: DataFrame) -> DataFrame:
    """Everything the dimension needs from wager rows, in one aggregate per player.

    Category and type shares, first cash wager, first wager of any kind and last wager all come
    from operation-4 rows; one scan and one shuffle serve all of them, and the aggregate is
    combined map-side so a player with a tenth of the ledger costs no straggler.
    """
    w = ledger.where(F.col("operation_type_id") == WAGER)
    amt = F.col("movement_amount")
    vert = F.col("service_legal_type")
    is_bet = amt <= 0
    order = [F.col("fecha_operacion"), F.col("movement_id")]
    return w.groupBy("partner_player_id").agg(
        F.count(F.when(is_bet, 1)).alias("n_bets"),
        dsum(-amt, is_bet & (vert == SPORTS)).alias("monto_aadd"),
        dsum(-amt, is_bet & (vert == LIVE_CASINO)).alias("monto_casino_vivo"),
        dsum(-amt, is_bet & (vert == SLOTS)).alias("monto_slots"),
        first_by(F.col("balance_type_id") == CASH, order, ["service_legal_type"]).alias("_ef"),
        first_by(is_bet, order, ["service_legal_type"]).alias("_abs"),
        F.max("fecha_operacion").alias("fecha_ultima_apuesta"))


def _category(p: DataFrame) -> DataFrame:
    total = F.col("monto_aadd") + F.col("monto_casino_vivo") + F.col("monto_slots")
    p = p.select("*", safe_pct(F.col("monto_aadd"), total).alias("pct_aadd"),
                 safe_pct(F.col("monto_casino_vivo"), total).alias("pct_casino_vivo"),
                 safe_pct(F.col("monto_slots"), total).alias("pct_slots"))
    cat = (F.when(F.col("pct_aadd") >= 70, "AADD").when(F.col("pct_casino_vivo") >= 70, "Casino Live")
           .when(F.col("pct_slots") >= 70, "Slots")
           .when((F.col("monto_aadd") == 0) & (F.col("monto_casino_vivo") == 0) & (F.col("monto_slots") == 0),
                 "Apuesta Rechazada")
           .otherwise("Mixto"))
    return p.withColumn("Categoria", cat)


def _type(p: DataFrame) -> DataFrame:
    casino = F.col("monto_casino_vivo") + F.col("monto_slots")
    total = F.col("monto_aadd") + casino
    p = p.select("*", safe_pct(F.col("monto_aadd"), total).alias("pct_aadd_t"),
                 safe_pct(casino, total).alias("pct_casino"))
    a, c = F.col("pct_aadd_t"), F.col("pct_casino")
    t = (F.when(a == 100, "AADD Puro").when(c == 100, "Casino Puro").when(a >= 70, "AADD Mixtos")
         .when(a >= 30, "Mixto").when((a == 0) & (c == 0), "Apuesta Rechazada").when(a < 30, "Casino Mixto")
         .otherwise("Revisar"))
    return p.withColumn("Tipo_Jugador", t)


def wager_category(ledger: DataFrame) -> DataFrame:
    """Category by share of wagered amount in sports, live casino and slots (70 % rule)."""
    p = _category(wager_profile(ledger).where(F.col("n_bets") > 0))
    return p.select("partner_player_id", "monto_aadd", "monto_casino_vivo", "monto_slots", "pct_aadd",
                    "pct_casino_vivo", "pct_slots", "Categoria")


def player_wager_category(spark: SparkSession, base: str) -> DataFrame:
    return wager_category(Lake(spark, base).ledger)


def wager_type(ledger: DataFrame) -> DataFrame:
    """Player type by sports versus casino share of wagered amount."""
    p = _type(wager_profile(ledger).where(F.col("n_bets") > 0))
    return p.select("partner_player_id", F.col("pct_aadd_t").alias("pct_aadd"), "pct_casino", "Tipo_Jugador")


def player_wager_type(spark: SparkSession, base: str) -> DataFrame:
    return wager_type(Lake(spark, base).ledger)


def first_wagers(ledger: DataFrame) -> DataFrame:
    """First cash wager and first wager of any kind per player (earliest time, then smallest id)."""
    p = wager_profile(ledger).where(F.col("_ef").isNotNull() | F.col("_abs").isNotNull())
    return p.select("partner_player_id",
                    F.col("_ef.service_legal_type").alias("primera_apuesta_ef"),
                    F.col("_ef.fecha_operacion").alias("fecha_primera_apuesta_ef"),
                    F.col("_abs.service_legal_type").alias("primera_apuesta_abs"),
                    F.col("_abs.fecha_operacion").alias("fecha_primera_apuesta_abs"))


def player_first_wagers(spark: SparkSession, base: str) -> DataFrame:
    return first_wagers(Lake(spark, base).ledger)


# ---------------------------------------------------------------- last activity
def last_payments_and_logins(cash: DataFrame, logins: DataFrame, punters: DataFrame) -> DataFrame:
    """Last approved deposit, withdrawal and login of every player key in either source.

    Each source is reduced to one row per key first; logins per replica account, then mapped to the key.
    """
    k = "partner_player_id"
    ct, st = F.col("transaction_type_id"), F.col("transaction_status_id")
    latest = lambda time, cond: F.max(F.when(cond, F.col(time)))
    money = cash.groupBy(k).agg(
        latest("transaction_approval_date", (ct == DEPOSIT) & (st == APPROVED)).alias("fecha_ultimo_deposito"),
        latest("transaction_sent_date", ct == WITHDRAWAL).alias("fecha_ultimo_retiro"))
    accounts = punters.select("dw", F.col("id").alias("player"), "partner").distinct()
    log = (logins.groupBy("dw", "player").agg(F.max("created_date").alias("fecha_ultima_conexion")).join(accounts, ["dw", "player"])
           .select(tenant_key("partner", "player").alias(k), "fecha_ultima_conexion"))
    return _latest(money.unionByName(log, allowMissingColumns=True))


def _latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("partner_player_id").agg(*[F.max(c).alias(c) for c in rows.columns if c != "partner_player_id"])


def last_activity(ledger: DataFrame, cash: DataFrame, logins: DataFrame, punters: DataFrame) -> DataFrame:
    """Last wager, approved deposit, withdrawal and login of every player key that any source knows.

    A key whose rows are all of other kinds (a rejected deposit, say) has nulls. The sources are combined by a union
    and an aggregate instead of a chain of outer joins.
    """
    wagers = ledger.groupBy("partner_player_id").agg(
        F.max(F.when(F.col("operation_type_id") == WAGER, F.col("fecha_operacion"))).alias("fecha_ultima_apuesta"))
    return _latest(wagers.unionByName(last_payments_and_logins(cash, logins, punters), allowMissingColumns=True))


def player_last_activity(spark: SparkSession, base: str) -> DataFrame:
    lake = Lake(spark, base)
    return last_activity(lake.ledger, lake.cash_transactions, lake.login_ips, lake.punters)


# ---------------------------------------------------------------- funnel
def registration_funnel(punters: DataFrame, cash: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Registrations per tenant and month, and first deposits within 7 and 30 days of registering."""
    b = base_legacy(punters, as_of).select("partner_player_id", "partner_id", "camada_registro", "fecha_registro")
    c = deposit_cohort(cash).select("partner_player_id", "FTD_approval_date")
    j = b.join(c, "partner_player_id", "left")
    ftd, reg = F.col("FTD_approval_date"), F.col("fecha_registro")

    def within(days):
        return F.count(F.when((ftd >= reg) & (ftd <= reg + F.expr(f"INTERVAL {days} DAYS")), 1))
    return j.groupBy("partner_id", "camada_registro").agg(
        F.count(F.lit(1)).alias("registered"), within(7).alias("ftd_7"), within(30).alias("ftd_30"),
        F.count(ftd).alias("ftd_ever"))


def registration_to_ftd_funnel(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lake = Lake(spark, base)
    return registration_funnel(lake.punters, lake.cash_transactions, as_of)


# ---------------------------------------------------------------- published dimension
DIMENSION_COLUMNS = ["partner_player_id", "partner_id", "player_id", "rango_edad", "fecha_registro", "Categoria",
                     "Tipo_Jugador", "Camada_deposito", "fecha_ultima_apuesta", "fecha_ultimo_deposito",
                     "fecha_ultima_conexion", "fecha_primera_apuesta_abs", "VIP", "fecha_actualizacion"]


def dimension(lake: Lake, as_of=DEFAULT_AS_OF, run_ts: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """The full player dimension and the report of keys excluded for occurring more than once."""
    run_ts = run_ts or default_run_ts(as_of)
    k = "partner_player_id"
    b = base_legacy(lake.punters, as_of).where(F.col("fecha_registro") < F.lit(as_date(as_of)).cast("timestamp_ntz"))
    prof = wager_profile(lake.ledger)
    prof = _type(_category(prof))
    prof = prof.select(k, F.when(F.col("n_bets") > 0, F.col("Categoria")).alias("Categoria"),
                       F.when(F.col("n_bets") > 0, F.col("Tipo_Jugador")).alias("Tipo_Jugador"),
                       F.col("_abs.fecha_operacion").alias("fecha_primera_apuesta_abs"), "fecha_ultima_apuesta")
    act = last_payments_and_logins(lake.cash_transactions, lake.login_ips, lake.punters).drop("fecha_ultimo_retiro")
    coh = deposit_cohort(lake.cash_transactions).select(k, "Camada_deposito")
    vip = vip_segment(lake.vip_list, lake.punters).select(k, "VIP")
    d = (b.join(prof, k, "left").join(act, k, "left").join(coh, k, "left").join(vip, k, "left")
         .withColumn("Categoria", F.coalesce("Categoria", F.lit("Sin Apuesta")))
         .withColumn("Tipo_Jugador", F.coalesce("Tipo_Jugador", F.lit("Sin Apuesta")))
         .withColumn("fecha_actualizacion", F.lit(run_ts).cast("timestamp")))
    kept, report = exclude_duplicate_keys(d.select(*DIMENSION_COLUMNS), [k])
    return kept, report


def dimension_keys(lake: Lake, as_of=DEFAULT_AS_OF) -> DataFrame:
    """(partner_player_id, partner_id, Camada_deposito) of the published dimension's rows.

    The dimension's enrichments are one row per key each, so its rows and duplicate-key exclusion
    depend only on the base rows, the cohort and the VIP list; this skips the wager and activity
    aggregates when only the keys are needed.
    """
    k = "partner_player_id"
    b = (base_legacy(lake.punters, as_of).where(F.col("fecha_registro") < F.lit(as_date(as_of)).cast("timestamp_ntz"))
         .select(k, "partner_id"))
    coh = deposit_cohort(lake.cash_transactions).select(k, "Camada_deposito")
    vip = vip_segment(lake.vip_list, lake.punters).select(k)
    d = b.join(coh, k, "left").join(vip, k, "left")
    kept, _ = exclude_duplicate_keys(d, [k])
    return kept


def publish_dimension(lake: Lake, store: str, as_of=DEFAULT_AS_OF, run_ts=None) -> DataFrame:
    """Overwrite the stored player dimension (and its duplicate-key report); return the stored rows."""
    kept, report = dimension(lake, as_of, run_ts)
    StoredTable(lake.spark, f"{store}/player_dimension_duplicates").commit(report)
    t = StoredTable(lake.spark, f"{store}/player_dimension")
    t.commit(kept.hint("rebalance"))  # files of the session's target size, however many tasks the last join had
    return t.read()
