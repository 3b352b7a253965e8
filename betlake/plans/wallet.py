"""Tenant-wallet jobs: revenue, cash flow, player monthly activity, KPIs and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betlake.functions.keys import month_key
from betlake.operators.rows import drop_copies, first_by
from betlake.operators.topk import top_k_per_group
from betlake.plans.common import MONEY_SUM, csum, dsum, zero
from betlake.sources.lake import Lake

WAGER, PRIZE, CONVERSION = 4, 3, 5
CASH, BONUS = 1, 8
DEPOSIT, WITHDRAWAL, ADJUSTMENT = 1, 2, 3
APPROVED = 2



# What the monthly figures need of a movement and of a payment, each with its row id.
MOVEMENT = ["movement_id", "partner_id", "partner_player_id", "service_legal_type", "operation_type_id", "balance_type_id",
            "movement_amount", "fecha_operacion"]
PAYMENT = ["partner_transaction_id", "partner_id", "partner_player_id", "transaction_type_id", "transaction_amount", "fecha"]


def movements(ledger: DataFrame, *operations: int) -> DataFrame:
    """The ledger's movements, each once, of the given operations."""
    return drop_copies(ledger.where(F.col("operation_type_id").isin(*operations)), *MOVEMENT)


def approved_payments(cash: DataFrame) -> DataFrame:
    """The approved payments, each once."""
    return drop_copies(cash.where(F.col("transaction_status_id") == APPROVED), *PAYMENT)


# ---------------------------------------------------------------- revenue by vertical
def ggr_by_vertical(ledger: DataFrame) -> DataFrame:
    """Per tenant, vertical and month: cash and bonus stakes, prizes, GGR and distinct players.

    Stakes and prizes come from verbatim-deduplicated ledger rows of operations 3 and 4. Two
    aggregation levels: per player first (combined map-side, so a hot player costs one row per
    month), then per group, where the distinct player count is a plain count.
    """
    rows = movements(ledger, WAGER, PRIZE).withColumn("mes", month_key("fecha_operacion"))
    g = ["partner_id", "service_legal_type", "mes"]
    per_player = rows.groupBy(*g, "partner_player_id").agg(
        dsum(-F.col("movement_amount"), (F.col("operation_type_id") == WAGER) & (F.col("balance_type_id") == CASH)).alias("stakes_cash"),
        dsum(-F.col("movement_amount"), (F.col("operation_type_id") == WAGER) & (F.col("balance_type_id") == BONUS)).alias("stakes_bonus"),
        dsum(F.col("movement_amount"), F.col("operation_type_id") == PRIZE).alias("prizes"),
        dsum(-F.col("movement_amount")).alias("ggr"))
    return per_player.groupBy(*g).agg(
        *[dsum(F.col(c)).alias(c) for c in ("stakes_cash", "stakes_bonus", "prizes", "ggr")],
        F.count(F.lit(1)).alias("players"))


def ggr_monthly_by_vertical(spark: SparkSession, base: str) -> DataFrame:
    return ggr_by_vertical(Lake(spark, base).ledger)


# ---------------------------------------------------------------- cash flow
def cash_flow_pivot(cash: DataFrame) -> DataFrame:
    """Approved deposits, withdrawals and adjustments per player and month, one wide row.

    A fixed-value pivot written as conditional sums: one aggregate, no extra job to find values.
    """
    out = approved_payments(cash).groupBy("partner_player_id", month_key("fecha").alias("mes")).agg(
        dsum(F.col("transaction_amount"), F.col("transaction_type_id") == DEPOSIT).alias("deposits"),
        dsum(F.col("transaction_amount"), F.col("transaction_type_id") == WITHDRAWAL).alias("withdrawals"),
        dsum(F.col("transaction_amount"), F.col("transaction_type_id") == ADJUSTMENT).alias("adjustments"),
        csum(F.col("transaction_type_id") == DEPOSIT).alias("n_deposits"))
    return out.withColumn("net", (F.col("deposits") - F.col("withdrawals")).cast(MONEY_SUM)).select(
        "partner_player_id", "mes", "deposits", "withdrawals", "adjustments", "n_deposits", "net")


def cash_flow_monthly_pivot(spark: SparkSession, base: str) -> DataFrame:
    return cash_flow_pivot(Lake(spark, base).cash_transactions)


# ---------------------------------------------------------------- balances
def wallet_balance(balances: DataFrame) -> DataFrame:
    """Current cash, bonus and total balance per player (missing or null as 0)."""
    amt = F.coalesce(F.col("balance_amount"), zero())
    out = balances.groupBy("partner_player_id").agg(
        dsum(amt, F.col("balance_type_id") == CASH).alias("cash"), dsum(amt, F.col("balance_type_id") == BONUS).alias("bonus"))
    return out.withColumn("total", (F.col("cash") + F.col("bonus")).cast(MONEY_SUM))


def player_wallet_balance(spark: SparkSession, base: str) -> DataFrame:
    return wallet_balance(Lake(spark, base).wallet_balances)


# ---------------------------------------------------------------- top players
def top_players(ledger: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` players by wagered amount per tenant and month (ties by key).

    The ranking runs on per-player sums and is salted, so even a tenant-month holding most
    players is ranked in parallel; the top-k cut is the feature here, not a sample.
    """
    sums = (ledger.where(F.col("operation_type_id") == WAGER)
            .groupBy("partner_id", month_key("fecha_operacion").alias("mes"), "partner_player_id")
            .agg(dsum(-F.col("movement_amount")).alias("wagered")))
    ranked = top_k_per_group(sums, ["partner_id", "mes"],
                             [F.col("wagered").desc(), F.col("partner_player_id").asc()], k,
                             tiebreak_col="partner_player_id")
    return ranked.select("partner_id", "mes", "rank", "partner_player_id", "wagered")


def top_players_by_stake(spark: SparkSession, base: str) -> DataFrame:
    return top_players(Lake(spark, base).ledger)


# ---------------------------------------------------------------- approximate dashboards
def stake_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of single wager size per vertical and month.

    ``percentile_approx`` keeps a mergeable sketch per group (rank error about 1/accuracy of n),
    so the group size never has to fit in one task.
    """
    size = (-F.col("movement_amount")).cast("double")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    out = (ledger.where((F.col("operation_type_id") == WAGER) & (F.col("movement_amount") < 0))
           .groupBy("service_legal_type", month_key("fecha_operacion").alias("mes"))
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return out.select("service_legal_type", "mes", "n", *[
        F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def stake_quantiles_by_vertical(spark: SparkSession, base: str) -> DataFrame:
    return stake_quantiles(Lake(spark, base).ledger)


def distinct_sketch(col, lg_k: int = 12):
    """Approximate distinct count from a mergeable HLL sketch; exact-list mode for small sets."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("bigint")


def active_players_daily(ledger: DataFrame) -> DataFrame:
    """Approximate distinct wagering players per tenant, vertical and day (HLL sketches)."""
    return (ledger.where(F.col("operation_type_id") == WAGER)
            .groupBy("partner_id", "service_legal_type", F.to_date("fecha_operacion").alias("dia"))
            .agg(distinct_sketch(F.col("partner_player_id"), 14).alias("approx_players")))


def active_players_daily_approx(spark: SparkSession, base: str) -> DataFrame:
    return active_players_daily(Lake(spark, base).ledger)


# ---------------------------------------------------------------- player monthly activity
def monthly_activity(ledger: DataFrame, cash: DataFrame) -> DataFrame:
    """Player-month activity fact: wagers, stakes, prizes, conversions, deposits, withdrawals.

    Both sources are deduplicated verbatim, brought to one long shape and aggregated once per
    (player, month): a single shuffle instead of a full outer join of two aggregates.
    """
    led = drop_copies(ledger, *[c for c in MOVEMENT if c != "service_legal_type"]).select(
        "partner_player_id", month_key("fecha_operacion").alias("mes"), "partner_id",
        F.lit(True).alias("is_ledger"), "operation_type_id", "balance_type_id",
        F.col("movement_amount").alias("amount"), F.lit(None).cast("int").alias("cash_type"))
    csh = (approved_payments(cash).select(
        "partner_player_id", month_key("fecha").alias("mes"), "partner_id",
        F.lit(False).alias("is_ledger"), F.lit(None).cast("int").alias("operation_type_id"),
        F.lit(None).cast("int").alias("balance_type_id"), F.col("transaction_amount").alias("amount"),
        F.col("transaction_type_id").alias("cash_type")))
    a = F.col("amount")
    op, bal, ct = F.col("operation_type_id"), F.col("balance_type_id"), F.col("cash_type")
    out = led.unionByName(csh).groupBy("partner_player_id", "mes").agg(
        F.coalesce(F.min(F.when(F.col("is_ledger"), F.col("partner_id"))),
                   F.min("partner_id")).alias("partner_id"),
        csum(op == WAGER).alias("wagers"),
        dsum(-a, op == WAGER).alias("stakes"),
        dsum(-a, (op == WAGER) & (bal == BONUS)).alias("stakes_bonus"),
        dsum(a, op == PRIZE).alias("prizes"),
        dsum(a, op == CONVERSION).alias("conversions"),
        dsum(a, ct == DEPOSIT).alias("deposits"),
        dsum(a, ct == WITHDRAWAL).alias("withdrawals"))
    return out.withColumn("activo", (F.col("wagers") > 0) | (F.col("deposits") > 0))


def player_monthly_activity(spark: SparkSession, base: str) -> DataFrame:
    lake = Lake(spark, base)
    return monthly_activity(lake.ledger, lake.cash_transactions)


# ---------------------------------------------------------------- shared player-month aggregates
def ledger_player_month(ledger: DataFrame) -> DataFrame:
    """One aggregate of wager, prize and conversion rows per (player, month), rows as stored.

    Risk cases 4 and 5 and the lifecycle's activity all read it, so the ledger (the largest
    table) is scanned and shuffled once for all three.
    """
    op, bal, amt = F.col("operation_type_id"), F.col("balance_type_id"), F.col("movement_amount")
    play = op.isin(WAGER, PRIZE)
    return (ledger.where(op.isin(WAGER, PRIZE, CONVERSION))
            .groupBy("partner_player_id", month_key("fecha_operacion").alias("mes")).agg(
                csum(op == WAGER).alias("wagers"), csum(play).alias("n_play"), csum(op == CONVERSION).alias("n_conv"),
                dsum(-amt, play).alias("GGR"), dsum(-amt, (op == WAGER) & (bal == CASH)).alias("Ap_Eftvo"),
                dsum(-amt, (op == WAGER) & (bal == BONUS)).alias("Ap_Bono"),
                dsum(amt, op == CONVERSION).alias("bono_conv")))


def cash_player_month(cash: DataFrame) -> DataFrame:
    """Approved deposits and withdrawals per (player, month of ``fecha``), rows as stored."""
    t, amt = F.col("transaction_type_id"), F.col("transaction_amount")
    return (cash.where((F.col("transaction_status_id") == APPROVED) & t.isin(DEPOSIT, WITHDRAWAL))
            .groupBy("partner_player_id", month_key("fecha").alias("mes")).agg(
                dsum(amt, t == DEPOSIT).alias("Deposito"), dsum(amt, t == WITHDRAWAL).alias("Retiro"),
                csum(t == DEPOSIT).alias("n_dep")))


# ---------------------------------------------------------------- deposit cohort
def deposit_cohort(cash: DataFrame) -> DataFrame:
    """First-deposit cohort month per player, from the source-declared first deposit row.

    Rows whose transaction id equals the declared first-deposit id; the earliest declared date
    wins when such rows disagree.
    """
    first = first_by(F.col("FTD_approval_date").isNotNull()
                     & (F.col("partner_transaction_id") == F.col("FTD_partner_transaction_id")),
                     [F.col("FTD_approval_date"), F.col("partner_id")], [])
    out = cash.groupBy("partner_player_id").agg(first.alias("_f")).where(F.col("_f").isNotNull())
    return out.select("partner_player_id", F.col("_f.partner_id").alias("partner_id"),
                      F.col("_f.FTD_approval_date").alias("FTD_approval_date"),
                      month_key(F.col("_f.FTD_approval_date")).alias("Camada_deposito"))


def player_deposit_cohort(spark: SparkSession, base: str) -> DataFrame:
    return deposit_cohort(Lake(spark, base).cash_transactions)


# ---------------------------------------------------------------- tenant KPIs
def tenant_kpis(ledger: DataFrame, cash: DataFrame) -> DataFrame:
    """Monthly management figures per tenant from ledger, approved cash and the FTD cohort."""
    led = movements(ledger, WAGER, PRIZE).drop("service_legal_type", "balance_type_id")
    per_player = led.groupBy("partner_id", month_key("fecha_operacion").alias("mes"), "partner_player_id").agg(
        F.max(F.when(F.col("operation_type_id") == WAGER, 1).otherwise(0)).alias("act"),
        dsum(-F.col("movement_amount"), F.col("operation_type_id") == WAGER).alias("stakes"), dsum(F.col("movement_amount"), F.col("operation_type_id") == PRIZE).alias("prizes"))
    led_m = per_player.groupBy("partner_id", "mes").agg(
        F.sum("act").cast("bigint").alias("active_players"), dsum(F.col("stakes")).alias("stakes"),
        dsum(F.col("prizes")).alias("prizes"), F.lit(None).cast(MONEY_SUM).alias("deposits"),
        F.lit(None).cast(MONEY_SUM).alias("withdrawals"), F.lit(None).cast("bigint").alias("ftds"))
    cash_m = approved_payments(cash).groupBy("partner_id", month_key("fecha").alias("mes")).agg(
        F.lit(None).cast("bigint").alias("active_players"), F.lit(None).cast(MONEY_SUM).alias("stakes"),
        F.lit(None).cast(MONEY_SUM).alias("prizes"),
        dsum(F.col("transaction_amount"), F.col("transaction_type_id") == DEPOSIT).alias("deposits"),
        dsum(F.col("transaction_amount"), F.col("transaction_type_id") == WITHDRAWAL).alias("withdrawals"),
        F.lit(None).cast("bigint").alias("ftds"))
    ftd_m = deposit_cohort(cash).groupBy("partner_id", F.col("Camada_deposito").alias("mes")).agg(
        F.lit(None).cast("bigint").alias("active_players"), F.lit(None).cast(MONEY_SUM).alias("stakes"),
        F.lit(None).cast(MONEY_SUM).alias("prizes"), F.lit(None).cast(MONEY_SUM).alias("deposits"),
        F.lit(None).cast(MONEY_SUM).alias("withdrawals"), F.count(F.lit(1)).alias("ftds"))
    out = led_m.unionByName(cash_m).unionByName(ftd_m).groupBy("partner_id", "mes").agg(
        F.coalesce(F.sum("active_players"), F.lit(0)).cast("bigint").alias("active_players"),
        dsum(F.col("stakes")).alias("stakes"), dsum(F.col("prizes")).alias("prizes"),
        dsum(F.col("deposits")).alias("deposits"), dsum(F.col("withdrawals")).alias("withdrawals"),
        F.coalesce(F.sum("ftds"), F.lit(0)).cast("bigint").alias("ftds"))
    out = out.withColumn("ggr", (F.col("stakes") - F.col("prizes")).cast(MONEY_SUM))
    nonzero = ((F.col("active_players") != 0) | (F.col("stakes") != 0) | (F.col("prizes") != 0)
               | (F.col("ggr") != 0) | (F.col("deposits") != 0) | (F.col("withdrawals") != 0)
               | (F.col("ftds") != 0))
    return out.where(nonzero).select("partner_id", "mes", "active_players", "stakes", "prizes", "ggr",
                                     "deposits", "withdrawals", "ftds")


def tenant_monthly_kpis(spark: SparkSession, base: str) -> DataFrame:
    lake = Lake(spark, base)
    return tenant_kpis(lake.ledger, lake.cash_transactions)
