"""The new betting platform: its sports-wager rows, its player dimension and the reconciliation of
a tenant migrated from a legacy replica onto it.

The platform keeps timestamps in UTC; rows are converted to the business time zone and cut to
seconds. A ticket holds bets, a bet holds selections (legs) on fixtures. Each bet yields up to four
kinds of wallet rows: cash stake, cash prize, bonus stake and bonus prize; each is spread evenly
over the bet's selections so the parts add up to the bet's amount.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from betlake.functions.keys import month_key, two_digit_code
from betlake.functions.labels import age_band, age_years, full_name
from betlake.operators.rows import tasks_for
from betlake.plans.affiliates import CONTRACTED, affiliate_id_key
from betlake.plans.common import DEFAULT_AS_OF
from betlake.plans.wagers import FACT_COLUMNS, fact
from betlake.sources.lake import Lake, read_optional

BUSINESS_ZONE = "America/Buenos_Aires"
MIGRATED_BOOKMAKER = 88
VOID_RESULTS = (8, 9, 10, 11)
PAYING_RESULTS = (1, 2, 3, 7)
RESOLVED_RESULTS, UNSETTLED_RESULTS = (1, 2, 4, 7), (5, 6)
# ticket type -> bet type of the wager fact (others keep their number)
TICKET_TYPE_TO_BET_TYPE = [(2, 3), (3, 4)]
NEW_PLATFORM_ROOM, NEW_PLATFORM_PROVIDER = 9009, 999


@dataclass
class NewPlatform:
    """The platform's tables. ``bookmakers`` maps bookmaker_id to the tenant code ``partner``."""
    bets: DataFrame
    tickets: DataFrame
    users: DataFrame
    bet_selections: DataFrame
    selections: DataFrame
    markets: DataFrame
    fixtures: DataFrame
    login_activities: DataFrame
    bookmakers: DataFrame


def read_platform(spark: SparkSession, folder: str) -> tuple[NewPlatform | None, list[str]]:
    """(platform, names of missing tables) of the tables stored in ``folder``; no platform if any is missing."""
    tables = {f.name: read_optional(spark, f"{folder}/{f.name}.parquet") for f in fields(NewPlatform)}
    missing = [name for name, table in tables.items() if table is None]
    return (None if missing else NewPlatform(**tables)), missing


def local_time(utc_ts) -> Column:
    """UTC wall clock -> business-zone wall clock, truncated to the second (no zone on either)."""
    c = F.col(utc_ts) if isinstance(utc_ts, str) else utc_ts
    return F.date_trunc("second", F.convert_timezone(F.lit("UTC"), F.lit(BUSINESS_ZONE), c)).cast("timestamp_ntz")


def player_local_id(user_id, bookmaker_id, legacy_player_id) -> Column:
    """Local part of the player key: the legacy id kept by migrated players (``legacy_player_id``); else,
    for the migrated bookmaker, its code and the id zero-padded to at least 8 digits; else the id."""
    return (F.when(legacy_player_id.isNotNull(), legacy_player_id.cast("string"))
            .when(bookmaker_id == MIGRATED_BOOKMAKER,
                  F.concat(bookmaker_id.cast("string"), F.lpad(user_id.cast("string"), F.greatest(F.length(user_id.cast("string")), F.lit(8)), F.lit("0"))))
            .otherwise(user_id.cast("string")))


def ordinary_users(users: DataFrame) -> DataFrame:
    """Players only: not locally registered test accounts, back-office or service users."""
    return users.where((F.col("local_register") == "0") & (F.col("is_backoffice") == "0")
                       & (F.col("is_services") == "0"))


def _bet_lines(np: NewPlatform) -> DataFrame:
    """Bets of ordinary users with ticket, tenant, selections (left), fixture and device."""
    b = np.bets.select(F.col("id").alias("bet_id"), "ticket_id", "result_status_id", "amount", "bonus_user_amount",
                       "potential_payment", "total_odd", "created_at", "settled_at").distinct()
    t = np.tickets.select(F.col("id").alias("ticket_id"), "user_id", "bookmaker_id", "login_activity_id",
                          "ticket_type_id", "total_amount", "ticket_status_id").distinct()
    u = ordinary_users(np.users).select(F.col("id").alias("user_id"), F.col("bookmaker_id").alias("u_bookmaker"),
                                        "legacy_player_id").distinct()
    bk = np.bookmakers.select("bookmaker_id", "partner").distinct()
    sel = (np.bet_selections.select("bet_id", "selection_id").distinct()
           .join(np.selections.select(F.col("id").alias("selection_id"), "market_id"), "selection_id", "left")
           .join(np.markets.select(F.col("id").alias("market_id"), F.col("code").alias("market"), "fixture_id"),
                 "market_id", "left")
           .join(np.fixtures.select(F.col("id").alias("fixture_id"), "start_at"), "fixture_id", "left"))
    la = np.login_activities.select(F.col("id").alias("login_activity_id"), "device_type")
    j = (b.join(t, "ticket_id").join(u, "user_id").join(bk, "bookmaker_id")
         .join(sel, "bet_id", "left").join(la, "login_activity_id", "left"))
    per_bet = Window.partitionBy("bet_id")
    per_ticket = Window.partitionBy("ticket_id")
    # each bet's lines and each ticket's lines are bounded by the bet/ticket size; the wide wager rows are
    # made and compared where the tickets lie, so the number of tasks grows with the selections
    return (j.withColumn("n_bet", F.count(F.lit(1)).over(per_bet))
            .repartition(tasks_for(np.bet_selections), "ticket_id")
            .withColumn("bet_size", F.count(F.lit(1)).over(per_ticket).cast("int")))


def _common(j: DataFrame) -> list[Column]:
    p = F.col("partner").cast("string")
    bet_type = F.col("ticket_type_id").cast("int")
    for src, dst in TICKET_TYPE_TO_BET_TYPE:
        bet_type = F.when(F.col("ticket_type_id") == src, F.lit(dst)).otherwise(bet_type)
    live = F.when(F.col("start_at").isNotNull() & (local_time("created_at") >= local_time("start_at")), 1).otherwise(0)
    event_key = F.when(F.col("bookmaker_id") == MIGRATED_BOOKMAKER,
                       F.concat(F.col("bookmaker_id").cast("string"), F.lit("0"), F.col("selection_id").cast("string"))
                       ).otherwise(F.concat(p, F.col("selection_id").cast("string")))
    device = F.col("device_type")
    res = F.col("result_status_id")
    return [
        local_time("created_at").alias("created_date"), local_time("settled_at").alias("resolution_date"),
        F.concat(p, player_local_id(F.col("user_id"), F.col("u_bookmaker"), F.col("legacy_player_id"))).alias("partner_player_id"),
        F.concat(p, F.col("ticket_id").cast("string"), F.col("bet_id").cast("string")).alias("partner_coupon_row_id"),
        F.col("partner").cast("int").alias("partner_id"), F.col("ticket_id").cast("bigint").alias("coupon_id"),
        F.col("bet_id").cast("bigint").alias("row_id"), "bet_size",
        F.lit(None).cast("int").alias("cant_ap_evento"), F.lit(None).cast("int").alias("evento_unico"),
        event_key.alias("partner_event_id"), F.col("selection_id").cast("bigint").alias("event_id"),
        F.when(res.isin(*RESOLVED_RESULTS), "Resuelta").when(res.isin(*UNSETTLED_RESULTS), "No Saldada")
        .otherwise("Pendiente").alias("resolucion"),
        F.col("total_odd").cast("decimal(10,4)").alias("row_odds"),
        F.try_divide(F.col("potential_payment"), F.col("amount")).cast("decimal(10,4)").alias("combination_odds"),
        F.col("total_amount").cast("decimal(15,2)").alias("combination_stake"),
        F.col("ticket_status_id").cast("int").alias("combination_status_id"), bet_type.cast("int").alias("bet_type_id"),
        live.cast("int").alias("live_betting_id"),
        F.when(device.like("%desktop%"), "WEB").when(device.like("%mobile%"), "MOBILE").otherwise("revisar")
        .alias("coupon_channel"),
        F.lit(NEW_PLATFORM_ROOM).alias("room_id"), F.lit(NEW_PLATFORM_PROVIDER).alias("provider_id")]


def wager_rows(np: NewPlatform) -> DataFrame:
    """Cash and bonus stake and prize rows of the platform, in the columns of the wager fact."""
    j = _bet_lines(np)
    amt, bonus, pay, n = F.col("amount"), F.col("bonus_user_amount"), F.col("potential_payment"), F.col("n_bet")
    res = F.col("result_status_id")
    live_bet = ~res.isin(*VOID_RESULTS) | res.isNull()
    paying = res.isin(*PAYING_RESULTS)
    created_day = F.to_date(local_time("created_at"))
    settled_day = F.to_date(local_time("settled_at"))
    bonus0 = F.coalesce(bonus, F.lit(0))
    branches = [
        # (filter, fecha, amount before the split, balance, operation)
        (live_bet & amt.isNotNull(), created_day, -(amt - bonus0), 1, 4),
        (paying & amt.isNotNull() & (amt != 0), settled_day, pay * (1 - F.try_divide(bonus0, amt)), 1, 3),
        (live_bet & bonus.isNotNull(), created_day, -bonus, 8, 4),
        (paying & (bonus > 0), settled_day, pay * F.try_divide(bonus, amt), 8, 3),
    ]
    # one pass over the lines: each line yields the branches whose condition holds
    kinds = F.array(*[
        F.when(cond, F.struct(fecha.alias("fecha"), F.round(F.try_divide(whole, n), 2).cast("decimal(15,2)")
                              .alias("row_amount"), F.lit(balance).alias("balance_type_id"),
                              F.lit(op).alias("operation_type_id")))
        for cond, fecha, whole, balance, op in branches])
    out = (j.select(*_common(j), F.explode(F.filter(kinds, lambda k: k.isNotNull())).alias("k"))
           .select("*", "k.*").drop("k"))
    out = out.withColumn("diccionario_aadd", two_digit_code("bet_type_id", "balance_type_id", "combination_status_id",
                                                            "operation_type_id", "live_betting_id"))
    return out.select(*FACT_COLUMNS).distinct()


def with_legacy(legacy_fact: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The wager fact over both systems (columns aligned by name)."""
    return legacy_fact.select(*FACT_COLUMNS).unionByName(new_rows.select(*FACT_COLUMNS))


def fact_over_systems(lake: Lake, platform_folder: str, as_of=DEFAULT_AS_OF) -> tuple[DataFrame, list[str]]:
    """(wager fact, names of missing platform tables) over the legacy replicas and, if it is there, the new platform.

    The load goes on without the platform: no row stands in for it, and the names tell what was missing.
    """
    platform, missing = read_platform(lake.spark, platform_folder)
    legacy = fact(lake, as_of)
    none = lake.spark.createDataFrame([], legacy.select(*FACT_COLUMNS).schema)
    return with_legacy(legacy, wager_rows(platform) if platform else none), missing


# ---------------------------------------------------------------- players
NEW_PLATFORM_PLAYER_COLUMNS = [
    "partner_player_id", "partner_id", "player_id", "player_alias", "nombre", "apellido", "fecha_nacimiento", "edad",
    "rango_edad", "sexo", "email", "phone", "address", "zip_code", "fecha_registro", "camada_registro",
    "player_country", "player_state", "player_city", "relacion_diccionario_g_t_s",
    "player_source_id", "partner_affiliate_id", "control_afiliador", "es_afiliado", "afiliador", "source", "tipo_afiliador"]


def source_affiliates(affiliates: DataFrame) -> DataFrame:
    """The active affiliate of each tenant's traffic source; of several, the one with the latest contract."""
    latest = F.struct("fecha_contrato", "nombre_affiliate", "nombre_source", "tipo_tabla", "tipo_afiliador", "affiliate_id")
    return (affiliates.where((F.col("activo") == 1) & F.col("source_id").isNotNull())
            .groupBy("partner_id", "source_id").agg(F.max(latest).alias("a")).select("partner_id", "source_id", "a.*"))


def with_affiliates(players: DataFrame, affiliates: DataFrame) -> DataFrame:
    """Players with the affiliate that their reseller (``player_source_id``) stands for.

    Players of a contracted affiliate count as 'Nuevo' if they registered on or after the contract date, else as
    'Fidelizado'. Without an affiliate, or with one of another kind, the flags are null.
    """
    a = source_affiliates(affiliates).select(
        F.col("partner_id").cast("int").alias("partner_id"), F.col("source_id").cast("bigint").alias("player_source_id"), "fecha_contrato",
        affiliate_id_key("partner_id", "affiliate_id").alias("partner_affiliate_id"), F.col("nombre_affiliate").alias("afiliador"),
        F.col("nombre_source").alias("source"), "tipo_afiliador", (F.lower(F.trim("tipo_tabla")) == CONTRACTED.lower()).alias("contracted"))
    new = F.when(F.col("fecha_registro") >= F.col("fecha_contrato"), "Nuevo").when(F.col("fecha_contrato").isNotNull(), "Fidelizado")
    return players.join(a, ["partner_id", "player_source_id"], "left").withColumns({
        "control_afiliador": F.when(F.col("contracted"), new), "es_afiliado": F.when(F.col("contracted"), "Es Afiliado")})


def player_dimension(np: NewPlatform, countries: DataFrame, states: DataFrame, cities: DataFrame, affiliates: DataFrame,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Players of the platform, keyed like the legacy dimension, with location names and affiliates."""
    u = ordinary_users(np.users)
    bk = np.bookmakers.select("bookmaker_id", "partner").distinct()
    loc = (cities.select(F.col("id").alias("city_id"), F.col("code").alias("player_city"), "state_id")
           .join(states.select(F.col("id").alias("state_id"), F.col("code").alias("player_state"), "country_id"),
                 "state_id", "left")
           .join(countries.select(F.col("id").alias("country_id"), F.col("code").alias("player_country")),
                 "country_id", "left"))
    reg = local_time("created_at")
    edad = age_years("birth_date", as_of)
    j = u.join(bk, "bookmaker_id").join(loc, "city_id", "left")
    # gender ids of the platform are 1 female, 2 male: the legacy coding is the other way round
    sexo = F.when(F.col("gender_id") == 1, 2).when(F.col("gender_id") == 2, 1).otherwise(F.col("gender_id"))
    players = j.select(
        F.concat(F.col("partner").cast("string"),
                 player_local_id(F.col("id"), F.col("bookmaker_id"), F.col("legacy_player_id"))).alias("partner_player_id"),
        F.col("partner").cast("int").alias("partner_id"), F.col("id").cast("bigint").alias("player_id"),
        F.col("username").alias("player_alias"), full_name("first_name", "middle_name").alias("nombre"),
        F.col("last_name").alias("apellido"), F.col("birth_date").alias("fecha_nacimiento"), edad.alias("edad"),
        age_band(edad).alias("rango_edad"), sexo.cast("int").alias("sexo"), "email",
        F.col("mobile_phone").alias("phone"), F.col("address1").alias("address"), F.col("postcode").alias("zip_code"),
        reg.alias("fecha_registro"), month_key(reg).alias("camada_registro"), "player_country", "player_state",
        "player_city", two_digit_code(sexo, F.lit(3), F.lit(2)).alias("relacion_diccionario_g_t_s"),
        F.col("referrer_reseller_id").cast("bigint").alias("player_source_id"))
    return with_affiliates(players, affiliates).select(*NEW_PLATFORM_PLAYER_COLUMNS)


# Contact columns where the platform's value wins when present; zip code and exclusion date are
# taken from the platform only.
PREFER_NEW = ["player_alias", "email", "phone", "address"]
NEW_ONLY = ["zip_code"]


def reconcile_migrated(legacy: DataFrame, new: DataFrame, partner_id: int) -> DataFrame:
    """Legacy dimension with the migrated tenant's players merged in from the platform.

    Players of the tenant present in both keep legacy attributes but take the platform's contact
    data (when present); platform players never seen in the legacy dimension are appended.
    Keys are equal by construction: migrated players carry their legacy id.
    """
    k = "partner_player_id"
    n = new.where(F.col("partner_id") == partner_id).alias("n")
    old = legacy.alias("o")
    j = old.join(n, k, "left")
    cols = []
    for c in legacy.columns:
        if c == k:
            cols.append(F.col(k))
        elif c in PREFER_NEW and c in new.columns:
            cols.append(F.coalesce(F.col(f"n.{c}"), F.col(f"o.{c}")).alias(c))
        elif c in NEW_ONLY and c in new.columns:
            cols.append(F.when(F.col("n.partner_id").isNotNull(), F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
        else:
            cols.append(F.col(f"o.{c}").alias(c))
    merged = j.select(*cols)
    unseen = n.join(legacy.select(k), k, "left_anti")
    for c in legacy.columns:
        if c not in unseen.columns:
            unseen = unseen.withColumn(c, F.lit(None).cast(legacy.schema[c].dataType))
    return merged.unionByName(unseen.select(*[F.col(c).cast(legacy.schema[c].dataType).alias(c) for c in legacy.columns]))
