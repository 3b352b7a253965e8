"""Sports-wager fact from the four legacy replicas, its allocation check and its code dictionaries.

Grain: one row per coupon leg and wallet movement. Every join stays inside one replica (``dw``
is part of each key). The plan joins three inputs keyed by (dw, coupon): legs with their fixture,
the coupon with its combination and player, and the coupon's stake/prize movements. Each is first
completed by its fixture, player or operation and then shuffled once by coupon; copies are dropped,
legs counted and the inputs joined where they then lie, in tasks whose number grows with the legs.
Joins by fixture and player read plain shuffles, which adaptive execution can split where one of
them is very popular.
"""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from betlake.functions.keys import decode_part, tenant_key, two_digit_code
from betlake.functions.labels import channel_label, settlement_status
from betlake.operators.rows import drop_copies_by, tasks_for
from betlake.plans.common import DEFAULT_AS_OF, MONEY_SUM, dsum
from betlake.plans.players import ordinary_punters
from betlake.sources.lake import Lake

PRIZE_OP, STAKE_OP, INTERNAL_BALANCE = 3, 4, 15

FACT_COLUMNS = [
    "created_date", "resolution_date", "fecha", "partner_player_id", "partner_coupon_row_id", "partner_id",
    "coupon_id", "row_id", "bet_size", "cant_ap_evento", "evento_unico", "partner_event_id", "event_id",
    "resolucion", "row_odds", "combination_odds", "combination_stake", "row_amount", "balance_type_id",
    "combination_status_id", "operation_type_id", "bet_type_id", "live_betting_id", "coupon_channel",
    "room_id", "provider_id", "diccionario_aadd"]


def _legs(lake: Lake, tasks: int) -> DataFrame:
    """Distinct legs with their fixture and the number of distinct legs of the coupon in that
    competition (a window over one coupon's legs, so bounded by the coupon size)."""
    legs = lake.coupon_rows.select("dw", "id", "coupon", "event", "live_betting", "odds", "provider")
    ev = drop_copies_by(lake.sport_events.select("dw", F.col("id").alias("event"), "competition", "start_date"), "dw", "event")
    j = drop_copies_by(legs.join(ev, ["dw", "event"]), "dw", "coupon", tasks=tasks)
    w = Window.partitionBy("dw", "coupon", "competition")
    return j.withColumn("legs_in_comp", F.size(F.collect_set("id").over(w)))


def _coupons(lake: Lake, tasks: int) -> DataFrame:
    """Coupons of ordinary players with their combination."""
    cp = lake.coupons.select("dw", F.col("id").alias("coupon"), "created_date", "player", "bet_type",
                             "channel", "room")
    co = lake.combinations.select("dw", "coupon", "resolution_date", "size", F.col("odds").alias("c_odds"),
                                  "stake", "status")
    pl = drop_copies_by(ordinary_punters(lake.punters).select("dw", F.col("id").alias("player"), "partner"), "dw", "player")
    return drop_copies_by(cp.join(pl, ["dw", "player"]), "dw", "coupon", tasks=tasks).join(
        drop_copies_by(co, "dw", "coupon", tasks=tasks), ["dw", "coupon"])


def _movements(lake: Lake, tasks: int) -> DataFrame:
    """Stake and prize movements of non-internal balances, partitioned by the coupon they reference."""
    ops = (lake.wallet_operations.where(F.col("type").isin(PRIZE_OP, STAKE_OP) & F.col("event_reference").isNotNull())
           .select("dw", F.col("id").alias("operation"), F.col("event_reference").alias("coupon"),
                   F.col("type").alias("op_type")))
    mv = lake.wallet_movements.where(F.col("balance_type") != INTERNAL_BALANCE)
    both = drop_copies_by(ops, "dw", "operation", tasks=tasks).join(drop_copies_by(mv, "dw", "operation", tasks=tasks), ["dw", "operation"])
    return both.select("dw", "coupon", "op_type", "balance_type", "amount").repartition(tasks, "dw", "coupon")


FEW_COUPONS = 2_000_000  # so many ids (some 30 MB) go to every executor; more are joined by a shuffle


def touched_since(lake: Lake, day: dt.date) -> SimpleNamespace:
    """The fact's input tables, cut down to coupons created or resolved after ``day``.

    Only their rows can be dated after ``day``. The coupons are found first, by filters that reach the scans; every
    other input is then reduced to them before any large join.
    """
    after = lambda c: F.col(c) >= F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")
    coupons = (lake.coupons.where(after("created_date")).select("dw", F.col("id").alias("coupon"))
               .union(lake.combinations.where(after("resolution_date")).select("dw", "coupon")).distinct().checkpoint())
    if coupons.count() <= FEW_COUPONS:
        coupons = F.broadcast(coupons)
    of = lambda table, name: table.join(coupons.withColumnRenamed("coupon", name), ["dw", name], "left_semi")
    operations = of(lake.wallet_operations, "event_reference")
    return SimpleNamespace(
        punters=lake.punters, sport_events=lake.sport_events, coupon_rows=of(lake.coupon_rows, "coupon"),
        coupons=of(lake.coupons, "id"), combinations=of(lake.combinations, "coupon"), wallet_operations=operations,
        wallet_movements=lake.wallet_movements.join(operations.select("dw", F.col("id").alias("operation")), ["dw", "operation"], "left_semi"))


def fact(lake: Lake | SimpleNamespace, as_of=DEFAULT_AS_OF, keep_dw: bool = False) -> DataFrame:
    """The wager fact at ``as_of`` (distinct rows)."""
    out = fact_rows(lake, resolucion=as_of)
    return (out if keep_dw else out.drop("dw")).distinct()


def fact_rows(lake: Lake | SimpleNamespace, **statuses) -> DataFrame:
    """The rows of the wager fact, repeated ones included, with the settlement state at one or more dates.

    Each of ``statuses`` names a column and the date that it is for; nothing else depends on a date.
    """
    tasks = tasks_for(lake.coupon_rows)
    j = _legs(lake, tasks).join(_coupons(lake, tasks), ["dw", "coupon"]).join(_movements(lake, tasks), ["dw", "coupon"])
    size = F.col("size")
    fecha = (F.when((F.col("op_type") == PRIZE_OP) & F.col("resolution_date").isNotNull(),
                    F.to_date("resolution_date")).otherwise(F.to_date("created_date")))
    row_amount = F.round(F.try_divide(F.col("amount"), size), 2).cast("decimal(15,2)")
    return j.select(
        "dw", "created_date", "resolution_date", fecha.alias("fecha"),
        tenant_key("partner", "player").alias("partner_player_id"),
        tenant_key("partner", "id").alias("partner_coupon_row_id"), F.col("partner").alias("partner_id"),
        F.col("coupon").alias("coupon_id"), F.col("id").alias("row_id"), size.alias("bet_size"),
        F.when(size > 1, F.col("legs_in_comp")).otherwise(1).cast("int").alias("cant_ap_evento"),
        F.when(size == 1, 1).when(F.col("legs_in_comp") == size, 2).otherwise(0).cast("int").alias("evento_unico"),
        tenant_key("partner", "event").alias("partner_event_id"), F.col("event").alias("event_id"),
        *[settlement_status("resolution_date", "start_date", day).alias(name) for name, day in statuses.items()],
        F.col("odds").alias("row_odds"), F.col("c_odds").alias("combination_odds"),
        F.col("stake").alias("combination_stake"), row_amount.alias("row_amount"),
        F.col("balance_type").alias("balance_type_id"), F.col("status").alias("combination_status_id"),
        F.col("op_type").alias("operation_type_id"), F.col("bet_type").alias("bet_type_id"),
        F.col("live_betting").alias("live_betting_id"), channel_label("channel").alias("coupon_channel"),
        F.col("room").alias("room_id"), F.col("provider").alias("provider_id"),
        two_digit_code("bet_type", "balance_type", "status", "op_type", "live_betting").alias("diccionario_aadd"))


def wager_fact_build(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return fact(Lake(spark, base), as_of).select(*FACT_COLUMNS)


def allocation_check(lake: Lake, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Coupon movements not fully covered by the sum of their allocated leg amounts."""
    g = ["dw", "coupon_id", "operation_type_id", "balance_type_id"]
    alloc = fact(lake, as_of, keep_dw=True).groupBy(*g).agg(dsum(F.col("row_amount")).alias("allocated"))
    mv = (_movements(lake, tasks_for(lake.coupon_rows))
          .groupBy("dw", F.col("coupon").alias("coupon_id"), F.col("op_type").alias("operation_type_id"),
                   F.col("balance_type").alias("balance_type_id"))
          .agg(dsum(F.col("amount")).alias("movement")))
    j = alloc.join(mv, g)
    return (j.withColumn("diff", (F.col("movement") - F.col("allocated")).cast(MONEY_SUM))
            .where(F.col("diff") != 0).select(*g, "movement", "allocated", "diff"))


def wager_allocation_check(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return allocation_check(Lake(spark, base), as_of)


# ---------------------------------------------------------------- code dictionaries
# Labels of the wager-code parts (id, label).
BET_TYPE_LABELS = [(1, "SIMPLE"), (3, "COMBINADA"), (4, "SISTEMA")]
BALANCE_LABELS = [(1, "Efectivo"), (8, "Bono universal"), (44, "Bono de FreeBets")]
STATUS_LABELS = [(3, "Aprobada"), (2, "Denegada"), (5, "Ganada"), (4, "Perdida"), (1, "Cancelada")]
OPERATION_LABELS = [(3, "Premio"), (4, "Apuesta")]
LIVE_LABELS = [(0, "Prematch"), (1, "Live")]
# Raw combination status -> status of the downstream status dictionary.
STATUS_REMAP = [(3, 1), (2, 3), (5, 4), (4, 5), (1, 7)]
# Combination statuses of the full dictionary, with the label used there (6 is cash-out).
FULL_STATUS_LABELS = STATUS_LABELS + [(6, "Cash Out")]
REVIEW = "REVISAR"

DICTIONARY_COLUMNS = ["diccionario_aadd", "bet_type_id", "bet_type", "balance_type_id", "balance_type",
                      "combination_status_id", "combination_status", "status_remapped", "operation_type_id",
                      "operation_type", "live_betting_id", "live_betting"]


def _label(c, pairs, default=REVIEW):
    m = F.create_map(*[x for k, v in pairs for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.element_at(m, c), F.lit(default)) if default is not None else F.element_at(m, c)


def observed_dictionary(codes: DataFrame) -> DataFrame:
    """Decode the distinct non-null codes into ids and labels; unknown ids are labelled for review."""
    d = codes.select("diccionario_aadd").where(F.col("diccionario_aadd").isNotNull()).distinct()
    parts = {n: decode_part("diccionario_aadd", i + 1) for i, n in enumerate(
        ["bet_type_id", "balance_type_id", "combination_status_id", "operation_type_id", "live_betting_id"])}
    d = d.select("diccionario_aadd", *[v.alias(k) for k, v in parts.items()])
    remap = F.element_at(F.create_map(*[x for k, v in STATUS_REMAP for x in (F.lit(k), F.lit(v))]),
                         F.col("combination_status_id"))
    return d.select(
        "diccionario_aadd", "bet_type_id", _label(F.col("bet_type_id"), BET_TYPE_LABELS).alias("bet_type"),
        "balance_type_id", _label(F.col("balance_type_id"), BALANCE_LABELS).alias("balance_type"),
        "combination_status_id", _label(F.col("combination_status_id"), STATUS_LABELS).alias("combination_status"),
        remap.cast("int").alias("status_remapped"),
        "operation_type_id", _label(F.col("operation_type_id"), OPERATION_LABELS).alias("operation_type"),
        "live_betting_id", _label(F.col("live_betting_id"), LIVE_LABELS).alias("live_betting"))


def wager_code_dictionary_observed(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return observed_dictionary(fact(Lake(spark, base), as_of))


def full_dictionary(coupons: DataFrame) -> DataFrame:
    """Every combination of the coupons' bet types (labelled by their type text) with the known
    balance, status, operation and live codes. The fixed code lists are exploded from literal
    arrays, so the product needs no cross join."""
    def arr(pairs, id_name, label_name):
        return F.array(*[F.struct(F.lit(k).cast("int").alias(id_name), F.lit(v).alias(label_name))
                         for k, v in pairs])
    bt = (coupons.where(F.col("bet_type").between(0, 99)).groupBy(F.col("bet_type").alias("bet_type_id"))
          .agg(F.min("type").alias("bet_type")))
    d = bt
    for pairs, i, l in [(BALANCE_LABELS, "balance_type_id", "balance_type"),
                        (FULL_STATUS_LABELS, "combination_status_id", "combination_status"),
                        (OPERATION_LABELS, "operation_type_id", "operation_type"),
                        (LIVE_LABELS, "live_betting_id", "live_betting")]:
        d = d.withColumn("_e", F.explode(arr(pairs, i, l))).select("*", f"_e.{i}", f"_e.{l}").drop("_e")
    code = two_digit_code("bet_type_id", "balance_type_id", "combination_status_id", "operation_type_id",
                          "live_betting_id")
    return d.withColumn("diccionario_aadd", code).withColumn("status_remapped", F.lit(None).cast("int")).select(
        *DICTIONARY_COLUMNS)


def wager_code_dictionary_full(spark: SparkSession, base: str) -> DataFrame:
    return full_dictionary(Lake(spark, base).coupons)


def merge_dictionaries(full: DataFrame, observed: DataFrame) -> DataFrame:
    """Full outer match on the code; the full dictionary wins per column, the remapped status
    comes from the observed one."""
    a, b = full.alias("a"), observed.alias("b")
    j = a.join(b, "diccionario_aadd", "full")
    cols = [F.col("diccionario_aadd")]
    for c in DICTIONARY_COLUMNS[1:]:
        if c == "status_remapped":
            cols.append(F.col("b.status_remapped").alias(c))
        else:
            cols.append(F.coalesce(F.col(f"a.{c}"), F.col(f"b.{c}")).alias(c))
    return j.select(*cols)
