"""Compliance checks: activity after self-exclusion, withdrawals of barely played money, betting rings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from betlake.functions.keys import tenant_key
from betlake.plans.common import MONEY_SUM, csum, dsum
from betlake.plans.wallet import APPROVED, CASH, DEPOSIT, WAGER, WITHDRAWAL
from betlake.sources.lake import Lake


def _approved(cash: DataFrame, kind: int) -> DataFrame:
    """Approved transactions of one type that have an approval time, each once."""
    return cash.where((F.col("transaction_type_id") == kind) & (F.col("transaction_status_id") == APPROVED)
                      & F.col("transaction_approval_date").isNotNull()).select(
        "partner_transaction_id", "partner_player_id", "partner_id", "transaction_amount",
        "transaction_approval_date").distinct()


# ---------------------------------------------------------------- self-exclusion
def excluded_accounts(punters: DataFrame) -> DataFrame:
    """(dw, player_id, partner_player_id, excluded_on, own_exclusion) of the accounts of excluded persons.

    Accounts with one national id, whatever its dots, blanks and dashes, belong to one person; an account
    without one is a person of its own.
    """
    nid = F.regexp_replace("national_id", r"[.\s-]", "")
    accounts = punters.groupBy("dw", F.col("id").alias("player_id"), tenant_key("partner", "id").alias("partner_player_id")).agg(
        F.max(F.when(nid != "", nid)).alias("nid"), F.min("exclusion_date").alias("own"))
    persons = accounts.where("nid is not null and own is not null").groupBy("nid").agg(F.min("own").alias("persons"))
    return accounts.join(persons, "nid", "left").withColumn("excluded_on", F.coalesce("persons", "own")).where(
        "excluded_on is not null").select("dw", "player_id", "partner_player_id", "excluded_on",
                                          F.col("own").isNotNull().alias("own_exclusion"))


def exclusion_breaches(lake: Lake) -> DataFrame:
    """Accounts with wagers, approved deposits or logins on a day after their person's exclusion.

    Only activity of excluded persons after their date leaves the first join, so copies are removed and
    sums are taken over those few rows instead of the whole ledger.
    """
    accounts = excluded_accounts(lake.punters)
    wagers = lake.ledger.where(F.col("operation_type_id") == WAGER).select(
        "partner_player_id", F.lit("wager").alias("kind"), F.col("movement_id").cast("string").alias("key"),
        F.col("fecha_operacion").alias("at"), (-F.col("movement_amount")).cast(MONEY_SUM).alias("amount"))
    deposits = lake.cash_transactions.where(
        (F.col("transaction_type_id") == DEPOSIT) & (F.col("transaction_status_id") == APPROVED)).select(
        "partner_player_id", F.lit("deposit").alias("kind"), F.col("partner_transaction_id").alias("key"),
        F.col("transaction_approval_date").alias("at"), F.col("transaction_amount").cast(MONEY_SUM).alias("amount"))
    logins = lake.login_ips.select(
        "dw", F.col("player").alias("player_id"), F.lit("login").alias("kind"), F.col("ip_address").alias("key"),
        F.col("created_date").alias("at"), F.lit(None).cast(MONEY_SUM).alias("amount"))
    late = F.to_date("at") > F.col("excluded_on")
    found = (wagers.union(deposits).join(accounts, "partner_player_id").where(late)
             .unionByName(logins.join(accounts, ["dw", "player_id"]).where(late)).distinct())
    is_ = lambda kind: F.col("kind") == kind
    return found.groupBy("dw", "player_id", "partner_player_id", "excluded_on", "own_exclusion").agg(
        csum(is_("wager")).alias("wagers"), dsum(F.col("amount"), is_("wager")).alias("staked"),
        csum(is_("deposit")).alias("deposits"), dsum(F.col("amount"), is_("deposit")).alias("deposited"),
        csum(is_("login")).alias("logins"), F.max("at").alias("last_activity"))


def self_exclusion_breaches(spark: SparkSession, base: str) -> DataFrame:
    return exclusion_breaches(Lake(spark, base))


# ---------------------------------------------------------------- withdrawals
def withdrawal_turnover(cash: DataFrame, ledger: DataFrame, min_turnover: float = 1) -> DataFrame:
    """Approved withdrawals with what was deposited and wagered in cash since the player's previous one.

    Each deposit and wager belongs to the player's next withdrawal. It is looked for within the day first,
    and what has none there goes on, as one sum a day, to the next day with a withdrawal. So a player with a
    large share of all rows is spread over as many tasks as there are days.
    """
    none = F.lit(None).cast(MONEY_SUM)
    out = _approved(cash, WITHDRAWAL)
    # of withdrawals at one time the first by id gets everything up to then
    order = F.struct(F.col("transaction_approval_date").alias("at"), F.col("partner_transaction_id").alias("id"),
                     "partner_id", F.col("transaction_amount").alias("withdrawn"))
    withdrawals = out.select("partner_player_id", F.col("transaction_approval_date").alias("at"), order.alias("own"),
                             none.alias("deposited"), none.alias("wagered"))
    deposits = _approved(cash, DEPOSIT).select(
        "partner_player_id", "transaction_approval_date", F.lit(None), F.col("transaction_amount").cast(MONEY_SUM), none)
    wagers = (ledger.where((F.col("operation_type_id") == WAGER) & (F.col("balance_type_id") == CASH))
              .select("movement_id", "partner_player_id", "fecha_operacion", "movement_amount").distinct()
              .select("partner_player_id", "fecha_operacion", F.lit(None), none, (-F.col("movement_amount")).cast(MONEY_SUM)))
    rows = withdrawals.union(deposits).union(wagers).withColumn("day", F.to_date("at"))

    backwards = Window.partitionBy("partner_player_id", "day").orderBy(F.desc("at"), F.desc_nulls_last("own"))
    sums = [F.sum("deposited").alias("deposited"), F.sum("wagered").alias("wagered")]
    within = rows.withColumn("next", F.last("own", ignorenulls=True).over(
        backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))).groupBy("partner_player_id", "day", "next").agg(*sums)
    days = within.groupBy("partner_player_id", "day").agg(
        F.min("next").alias("first"), *[F.sum(F.when(F.col("next").isNull(), F.col(c))).alias(c) for c in ("deposited", "wagered")])
    later = Window.partitionBy("partner_player_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("next", F.last("first", ignorenulls=True).over(later)).select(*within.columns)

    total = within.union(carried).where("next is not null").groupBy("partner_player_id", "next").agg(
        dsum(F.col("deposited")).alias("deposited"), dsum(F.col("wagered")).alias("wagered"))
    played = F.col("deposited") > 0
    return total.select(
        F.col("next.id").alias("partner_transaction_id"), "partner_player_id", "next.partner_id",
        F.col("next.at").alias("transaction_approval_date"), "next.withdrawn", "deposited", "wagered",
        F.when(F.col("deposited") != 0, F.col("wagered").cast("double") / F.col("deposited").cast("double")).alias("turnover"),
        (played & (F.col("wagered") < F.col("deposited") * F.lit(min_turnover))).alias("flagged"))


def withdrawal_turnover_check(spark: SparkSession, base: str) -> DataFrame:
    lake = Lake(spark, base)
    return withdrawal_turnover(lake.cash_transactions, lake.ledger)


# ---------------------------------------------------------------- betting rings
def bet_pairs(coupons: DataFrame, coupon_rows: DataFrame, minutes: int = 10, min_events: int = 5) -> DataFrame:
    """Pairs of players of one replica who bet within ``minutes`` of each other on ``min_events`` fixtures or more.

    Bets meet by fixture and time slot, never by fixture alone: an earlier bet looks into its own slot and the
    next, so a popular fixture costs its real meetings and is spread over as many tasks as it has slots.
    Players with fewer fixtures than ``min_events`` can be in no pair and are left out before.
    """
    placed = coupons.select("dw", F.col("id").alias("coupon"), "player", "created_date").distinct()
    bets = (coupon_rows.select("dw", "coupon", "event").distinct().join(placed, ["dw", "coupon"])
            .select("dw", "player", "event", F.col("created_date").alias("at")).distinct())
    active = bets.groupBy("dw", "player", "event").agg(F.lit(1)).groupBy("dw", "player").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_events)
    clock = (F.date_diff("at", F.lit("1970-01-01").cast("date")).cast("long") * 1440 + F.hour("at") * 60 + F.minute("at"))
    # a slot is a minute longer than the reach, as its time is cut to whole minutes
    bets = bets.join(active, ["dw", "player"]).withColumn("slot", F.floor(clock / (minutes + 1)))
    first = bets.withColumn("slot", F.explode(F.array("slot", F.col("slot") + 1))).alias("x")
    near = F.col("y.at").between(F.col("x.at"), F.col("x.at") + F.make_dt_interval(mins=F.lit(minutes)))
    x_first = F.col("x.player") < F.col("y.player")
    pick = lambda col, name: [F.when(x_first, F.col(f"x.{col}")).otherwise(F.col(f"y.{col}")).alias(f"{name}_a"),
                              F.when(x_first, F.col(f"y.{col}")).otherwise(F.col(f"x.{col}")).alias(f"{name}_b")]
    met = (first.join(bets.alias("y"), ["dw", "event", "slot"]).where(near & (F.col("x.player") != F.col("y.player")))
           .select("dw", "event", *pick("player", "player"), *pick("n", "n")).distinct())
    return (met.groupBy("dw", "player_a", "player_b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("events"))
            .where(F.col("events") >= min_events)
            .select("dw", "player_a", "player_b", "events", (F.col("events") / F.least("n_a", "n_b")).alias("overlap")))


def coordinated_bet_pairs(spark: SparkSession, base: str) -> DataFrame:
    lake = Lake(spark, base)
    return bet_pairs(lake.coupons, lake.coupon_rows)
