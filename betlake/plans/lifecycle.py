"""Monthly lifecycle of depositing players on a gap-free month spine, and what derives from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from betlake.operators.spine import month_spine, run_lengths
from betlake.plans.common import DEFAULT_AS_OF, prev_month_start
from betlake.plans.wallet import cash_player_month, deposit_cohort, ledger_player_month
from betlake.sources.lake import Lake


def active_months(ledger_months: DataFrame, cash_months: DataFrame) -> DataFrame:
    """(player, month) pairs with a wager or an approved deposit, from the shared month aggregates."""
    bets = ledger_months.where(F.col("wagers") > 0).select("partner_player_id", F.col("mes").alias("periodo"))
    deps = cash_months.where(F.col("n_dep") > 0).select("partner_player_id", F.col("mes").alias("periodo"))
    return bets.unionByName(deps).distinct().withColumn("activo", F.lit(True))


def lifecycle(ledger: DataFrame, cash: DataFrame, as_of=DEFAULT_AS_OF, cohort: DataFrame | None = None,
              ledger_months: DataFrame | None = None, cash_months: DataFrame | None = None) -> DataFrame:
    """Status per spine month: FTD, Fidelización, Recupero, Churn (1-2 idle months), Abandono (3+).

    The spine runs from each player's first-deposit month to the month before ``as_of``. Windows
    are per player over that spine, at most one row per calendar month, so their size does not
    grow with activity volume.
    """
    coh = (cohort if cohort is not None else deposit_cohort(cash)).select("partner_player_id", "Camada_deposito")
    lm = ledger_months if ledger_months is not None else ledger_player_month(ledger)
    cm = cash_months if cash_months is not None else cash_player_month(cash)
    spine = month_spine(coh, "Camada_deposito", prev_month_start(as_of))
    s = (spine.join(active_months(lm, cm), ["partner_player_id", "periodo"], "left")
         .withColumn("activo", F.coalesce("activo", F.lit(False))))
    s = run_lengths(s, ["partner_player_id"], "periodo", "activo")
    w = Window.partitionBy("partner_player_id").orderBy("periodo")
    prev_active = F.lag("activo").over(w)
    status = (F.when(F.col("periodo") == F.col("Camada_deposito"), "FTD")
              .when(F.col("activo") & prev_active, "Fidelización")
              .when(F.col("activo"), "Recupero")
              .when(F.col("inactive_run") <= 2, "Churn")
              .otherwise("Abandono"))
    s = s.withColumn("status", status).withColumn("_prev_run", F.lag("inactive_run").over(w))
    return s.select("partner_player_id", "periodo", "activo", "inactive_run", "status", "_prev_run", "Camada_deposito")


def player_lifecycle_status(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lake = Lake(spark, base)
    return lifecycle(lake.ledger, lake.cash_transactions, as_of).select(
        "partner_player_id", "periodo", "activo", "inactive_run", "status")


def reactivation_case(life: DataFrame) -> DataFrame:
    """Risk case 7: 5 for the first-deposit month and for a return after 3+ idle spine months."""
    hit = (F.col("status") == "FTD") | ((F.col("status") == "Recupero") & (F.col("_prev_run") >= 3))
    return life.select("partner_player_id", F.col("periodo").alias("mes"),
                       F.when(hit, 5).otherwise(1).cast("int").alias("Res7"))


def risk_case7_reactivation(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lake = Lake(spark, base)
    return reactivation_case(lifecycle(lake.ledger, lake.cash_transactions, as_of))


def longest_inactivity(life: DataFrame) -> DataFrame:
    """Longest and current idle run and number of returns per player."""
    return life.groupBy("partner_player_id").agg(
        F.max("inactive_run").cast("int").alias("longest_gap"),
        F.max_by("inactive_run", "periodo").cast("int").alias("current_gap"),
        F.count(F.when(F.col("status") == "Recupero", 1)).cast("int").alias("returns"))


def player_longest_inactivity(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lake = Lake(spark, base)
    return longest_inactivity(lifecycle(lake.ledger, lake.cash_transactions, as_of))


def cohort_retention(ledger: DataFrame, cash: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Players of each first-deposit cohort and tenant active k months after their first month."""
    life = lifecycle(ledger, cash, as_of)
    partner = cash.groupBy("partner_player_id").agg(F.min("partner_id").alias("partner_id"))
    k = F.months_between(F.to_date(F.concat("periodo", F.lit("-01"))),
                         F.to_date(F.concat("Camada_deposito", F.lit("-01")))).cast("int")
    out = (life.join(partner, "partner_player_id")
           .groupBy("partner_id", F.col("Camada_deposito").alias("cohort"), k.alias("k"))
           .agg(F.count(F.lit(1)).alias("cohort_size"), F.count(F.when(F.col("activo"), 1)).alias("active")))
    return out.withColumn("rate", (F.col("active") / F.col("cohort_size")).cast("double"))


def ftd_cohort_retention(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lake = Lake(spark, base)
    return cohort_retention(lake.ledger, lake.cash_transactions, as_of)
