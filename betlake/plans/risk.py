"""The eight monthly risk rules, the weighted risk score and the reports built on it.

Each case yields one row per (player key, month) that triggers it (case 8: per player). The
score combines them by one union and one aggregate per (player, month) instead of a chain of
full outer joins, so the combination costs a single shuffle whatever the number of cases.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betlake.functions.keys import month_key, tenant_key
from betlake.functions.labels import band
from betlake.operators.spine import month_spine
from betlake.operators.topk import top_k_per_group
from betlake.plans.common import DEFAULT_AS_OF, MONEY_SUM, dsum, prev_month_start, zero
from betlake.plans.lifecycle import lifecycle, reactivation_case
from betlake.plans.players import dimension_keys, ordinary_punters
from betlake.plans.wallet import BONUS, CASH, cash_player_month, deposit_cohort, ledger_player_month
from betlake.session import shared_dir
from betlake.sources.lake import Lake

CASHED_OUT, DENIED, ANNULLED = 6, 2, 7

# Weights of cases 1..8 in the risk score; they add up to 1.00.
CASE_WEIGHTS = ["0.09", "0.09", "0.07", "0.07", "0.18", "0.18", "0.14", "0.18"]

METRICS = ["cant_CashOut", "cant_ApCuotaBaja", "cant_ips", "bono_conv", "GGR", "Ap_Eftvo", "Ap_Bono",
           "Deposito", "Retiro", "Saldo_Disponible"]
COUNT_METRICS = {"cant_CashOut", "cant_ApCuotaBaja", "cant_ips"}


def accounts(punters: DataFrame) -> DataFrame:
    """(dw, id, partner, type, status) of every account: the one punters scan the cases share."""
    return punters.select("dw", "id", "partner", "type", "status").distinct()


def _player_coupons(lake: Lake, acc: DataFrame | None = None) -> DataFrame:
    """Coupons of ordinary players with their combination and tenant key."""
    acc = acc if acc is not None else accounts(lake.punters)
    cp = lake.coupons.select("dw", F.col("id").alias("coupon"), "player", "created_date")
    co = lake.combinations.select("dw", "coupon", "resolution_date", "odds", "status")
    pl = ordinary_punters(acc).select("dw", F.col("id").alias("player"), "partner").distinct()
    return (cp.join(co, ["dw", "coupon"]).join(pl, ["dw", "player"])
            .withColumn("partner_player_id", tenant_key("partner", "player")))


def coupon_cases(coupons: DataFrame, lo: str = "1.0000", hi: str = "1.0700") -> DataFrame:
    """Cases 1 and 2 in one pass over the player coupons: each coupon contributes a cash-out row
    (month of resolution, else creation) and/or a low-odds row (month of creation), and one
    aggregate per (player, month) counts both."""
    odds_in = F.col("odds").between(F.lit(Decimal(lo)), F.lit(Decimal(hi)))
    tagged = F.array(
        F.when(F.col("status") == CASHED_OUT, F.struct(
            F.lit(1).alias("kind"), month_key(F.coalesce("resolution_date", "created_date")).alias("mes"))),
        F.when(odds_in & (F.col("status") != DENIED), F.struct(
            F.lit(2).alias("kind"), month_key("created_date").alias("mes"))))
    rows = (coupons.select("partner_player_id", "dw", "coupon", F.explode(tagged).alias("t"))
            .where(F.col("t").isNotNull()).select("partner_player_id", "dw", "coupon", "t.kind", "t.mes"))
    per = rows.distinct()
    out = per.groupBy("partner_player_id", "mes").agg(
        F.count(F.when(F.col("kind") == 1, 1)).alias("cant_CashOut"),
        F.count(F.when(F.col("kind") == 2, 1)).alias("cant_ApCuotaBaja"))
    return out.select("partner_player_id", "mes",
                      F.when(F.col("cant_CashOut") > 0, F.col("cant_CashOut")).alias("cant_CashOut"),
                      F.when(F.col("cant_CashOut") > 0, F.lit(5)).alias("Res1"),
                      F.when(F.col("cant_ApCuotaBaja") > 0, F.col("cant_ApCuotaBaja")).alias("cant_ApCuotaBaja"),
                      F.when(F.col("cant_ApCuotaBaja") > 0, F.lit(5)).alias("Res2"))


def cashout_case(lake: Lake, coupons: DataFrame | None = None) -> DataFrame:
    """Case 1: months with a cashed-out coupon score 5 (month of resolution, else of creation)."""
    c = (coupons if coupons is not None else _player_coupons(lake)).where(F.col("status") == CASHED_OUT)
    mes = month_key(F.coalesce("resolution_date", "created_date"))
    return (c.groupBy("partner_player_id", mes.alias("mes"))
            .agg(F.count_distinct("dw", "coupon").alias("cant_CashOut"))
            .withColumn("Res1", F.lit(5)))


def risk_case1_cashout(spark: SparkSession, base: str) -> DataFrame:
    return cashout_case(Lake(spark, base))


def low_odds_case(lake: Lake, coupons: DataFrame | None = None, lo: str = "1.0000", hi: str = "1.0700") -> DataFrame:
    """Case 2: months with a non-denied coupon at combined odds in [lo, hi] score 5."""
    odds_in = F.col("odds").between(F.lit(Decimal(lo)), F.lit(Decimal(hi)))
    c = (coupons if coupons is not None else _player_coupons(lake)).where(odds_in & (F.col("status") != DENIED))
    return (c.groupBy("partner_player_id", month_key("created_date").alias("mes"))
            .agg(F.count_distinct("dw", "coupon").alias("cant_ApCuotaBaja"))
            .withColumn("Res2", F.lit(5)))


def risk_case2_low_odds(spark: SparkSession, base: str) -> DataFrame:
    return low_odds_case(Lake(spark, base))


def _addresses(lake: Lake, acc: DataFrame | None = None) -> DataFrame:
    addr = F.lower(F.trim(F.col("ip_address")))
    li = (lake.login_ips.select("dw", "player", month_key("created_date").alias("mes"), addr.alias("addr"))
          .where(F.col("addr").isNotNull() & (F.col("addr") != "")))
    acc = acc if acc is not None else accounts(lake.punters)
    return li, acc.select("dw", F.col("id").alias("player"), "partner").distinct()


IPS_EDGES, IPS_SCORES, IPS_TOP = [9, 19, 29], [1, 2, 4], 5


def distinct_ips_case(lake: Lake, acc: DataFrame | None = None) -> DataFrame:
    """Case 3: distinct login addresses per month: <=9 -> 1, <=19 -> 2, <=29 -> 4, else 5."""
    li, accts = _addresses(lake, acc)
    per = li.distinct().join(accts, ["dw", "player"])  # an account may have rows in several replicas
    out = (per.select(tenant_key("partner", "player").alias("partner_player_id"), "mes", "addr").distinct()
           .groupBy("partner_player_id", "mes").agg(F.count(F.lit(1)).alias("cant_ips")))
    return out.withColumn("Res3", band("cant_ips", IPS_EDGES, IPS_SCORES, IPS_TOP).cast("int"))


def risk_case3_distinct_ips(spark: SparkSession, base: str) -> DataFrame:
    return distinct_ips_case(Lake(spark, base))


def approx_distinct_ips(lake: Lake) -> DataFrame:
    """Case 3 counted with mergeable HLL sketches, for login logs too large for exact counts."""
    li, accts = _addresses(lake)
    per = li.groupBy("dw", "player", "mes").agg(F.hll_sketch_agg("addr", 12).alias("sketch"))
    out = per.join(accts, ["dw", "player"]).groupBy(
        tenant_key("partner", "player").alias("partner_player_id"), "mes").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("approx_ips"))
    return out.withColumn("Res3", band("approx_ips", IPS_EDGES, IPS_SCORES, IPS_TOP).cast("int"))


def approx_distinct_ips_monthly(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_ips(Lake(spark, base))


def bonus_conversion_case(lake: Lake, ledger_months: DataFrame | None = None) -> DataFrame:
    """Case 4: monthly bonus converted to cash (>= 0): <=10000 -> 2, <=43500 -> 4, else 5."""
    lm = ledger_months if ledger_months is not None else ledger_player_month(lake.ledger)
    out = lm.where((F.col("n_conv") > 0) & (F.col("bono_conv") >= 0)).select("partner_player_id", "mes", "bono_conv")
    res = band("bono_conv", [Decimal("10000.00"), Decimal("43500.00")], [2, 4], 5)
    return out.withColumn("Res4", res.cast("int"))


def risk_case4_bonus_conversion(spark: SparkSession, base: str) -> DataFrame:
    return bonus_conversion_case(Lake(spark, base))


def bonus_losses_case(lake: Lake, ledger_months: DataFrame | None = None) -> DataFrame:
    """Case 5: the house lost (GGR < 0) and bonus stakes exceeded cash stakes -> 5, else 1."""
    lm = ledger_months if ledger_months is not None else ledger_player_month(lake.ledger)
    out = lm.where(F.col("n_play") > 0).select("partner_player_id", "mes", "GGR", "Ap_Eftvo", "Ap_Bono")
    hit = (F.col("GGR") < 0) & (F.col("Ap_Bono") > F.col("Ap_Eftvo"))
    return out.withColumn("Res5", F.when(hit, 5).otherwise(1))


def risk_case5_bonus_losses(spark: SparkSession, base: str) -> DataFrame:
    return bonus_losses_case(Lake(spark, base))


def funds_mismatch_case(lake: Lake, cash_months: DataFrame | None = None) -> DataFrame:
    """Case 6: deposits short of withdrawals plus current balance, scored by deposit size."""
    cm = cash_months if cash_months is not None else cash_player_month(lake.cash_transactions)
    m = cm.select("partner_player_id", "mes", "Deposito", "Retiro")
    bal = (lake.wallet_balances.where(F.col("balance_type_id").isin(CASH, BONUS))
           .groupBy("partner_player_id")
           .agg(dsum(F.coalesce(F.col("balance_amount"), zero())).alias("Saldo_Disponible")))
    out = m.join(bal, "partner_player_id", "left").withColumn(
        "Saldo_Disponible", F.coalesce("Saldo_Disponible", zero()))
    short = F.col("Deposito") < F.col("Retiro") + F.col("Saldo_Disponible")
    size = band("Deposito", [Decimal("100000.00"), Decimal("200000.00")], [2, 4], 5)
    return out.withColumn("Res6", F.when(short, size).otherwise(1).cast("int"))


def risk_case6_funds_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return funds_mismatch_case(Lake(spark, base))


def shared_password_case(lake: Lake) -> DataFrame:
    """Case 8: players sharing a password token with another player: 3, or 5 if any account of
    any of their token groups has an annulled contract (status 7).

    Tokens are compared through their SHA-256 digest: equal text gives equal digests, and the
    token itself leaves the scan only as a digest and never reaches the output. Groups are
    aggregated first (a hot token collapses map-side) and joined back by digest.
    """
    acc = (lake.punters.where(F.col("password").isNotNull())  # copies change neither distinct counts nor maxima
           .select(tenant_key("partner", "id").alias("partner_player_id"),
                   F.sha2(F.col("password"), 256).alias("tok"), "status"))
    groups = acc.groupBy("tok").agg(F.count_distinct("partner_player_id").alias("n"),
                                    F.max(F.when(F.col("status") == ANNULLED, 1).otherwise(0)).alias("any7"))
    member = acc.select("partner_player_id", "tok").distinct().join(groups, "tok")
    out = member.groupBy("partner_player_id").agg(
        F.max(F.when(F.col("n") >= 2, F.col("n"))).alias("n_sharers"), F.max("any7").alias("any7"))
    return out.where(F.col("n_sharers").isNotNull()).select(
        "partner_player_id", F.col("n_sharers").cast("bigint"),
        F.when(F.col("any7") == 1, 5).otherwise(3).cast("int").alias("Res8"))


def risk_case8_shared_password(spark: SparkSession, base: str) -> DataFrame:
    return shared_password_case(Lake(spark, base))


# ---------------------------------------------------------------- score
SCORE_COLUMNS = (["partner_player_id", "mes", "partner_id", "FTD"] + [f"Res{i}" for i in range(1, 9)]
                 + ["Resultado"] + METRICS)


def weighted_result(res_cols: list) -> F.Column:
    """Exact decimal(10,2) weighted sum of the eight case results."""
    total = None
    for c, w in zip(res_cols, CASE_WEIGHTS):
        term = c.cast("decimal(10,0)") * F.lit(Decimal(w))
        total = term if total is None else total + term
    return total.cast("decimal(10,2)")


def score(lake: Lake, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly risk matrix per known player: eight case scores, weighted total and the metrics.

    Runs two small jobs while building the plan: the ledger and cash player-month aggregates are
    checkpointed to the shared folder so every case reads them instead of rescanning the sources.
    """
    shared_dir(lake.spark)
    acc = accounts(lake.punters)
    # Cases 4, 5 and 6 and the lifecycle read the same player-month aggregates with different
    # columns, which defeats exchange reuse; writing them once keeps the ledger to one scan.
    lm = ledger_player_month(lake.ledger).checkpoint()
    cm = cash_player_month(lake.cash_transactions).checkpoint()
    coh = deposit_cohort(lake.cash_transactions)
    life = lifecycle(lake.ledger, lake.cash_transactions, as_of, cohort=coh, ledger_months=lm, cash_months=cm)
    cases = [coupon_cases(_player_coupons(lake, acc)), distinct_ips_case(lake, acc),
             bonus_conversion_case(lake, lm), bonus_losses_case(lake, lm), funds_mismatch_case(lake, cm),
             reactivation_case(life)]
    long = cases[0]
    for c in cases[1:]:
        long = long.unionByName(c, allowMissingColumns=True)
    value_cols = [f"Res{i}" for i in range(1, 8)] + METRICS
    m = long.groupBy("partner_player_id", "mes").agg(*[F.max(c).alias(c) for c in value_cols])
    known = ordinary_punters(acc).select(tenant_key("partner", "id").alias("partner_player_id"),
                                         F.col("partner").alias("partner_id")).distinct()
    coh = coh.select("partner_player_id", F.col("Camada_deposito").alias("FTD"))
    c8 = shared_password_case(lake).select("partner_player_id", "Res8")
    s = (m.join(known, "partner_player_id").join(c8, "partner_player_id", "left")
         .join(coh, "partner_player_id", "left"))
    for i in range(1, 9):
        s = s.withColumn(f"Res{i}", F.coalesce(F.col(f"Res{i}"), F.lit(1)).cast("int"))
    for c in METRICS:
        fill = F.lit(0).cast("bigint") if c in COUNT_METRICS else zero()
        s = s.withColumn(c, F.coalesce(F.col(c).cast("bigint" if c in COUNT_METRICS else MONEY_SUM), fill))
    s = s.withColumn("Resultado", weighted_result([F.col(f"Res{i}") for i in range(1, 9)]))
    return s.select(*SCORE_COLUMNS)


def risk_score(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return score(Lake(spark, base), as_of)


def matrix_long(scores: DataFrame) -> DataFrame:
    """Each score row as eight (case, result, weight, contribution) rows."""
    entries = F.array(*[F.struct(F.lit(i + 1).alias("caso"), F.col(f"Res{i + 1}").alias("res"),
                                 F.lit(Decimal(w)).cast("decimal(3,2)").alias("weight"))
                        for i, w in enumerate(CASE_WEIGHTS)])
    out = scores.select("partner_player_id", "mes", F.explode(entries).alias("e")).select(
        "partner_player_id", "mes", "e.caso", "e.res", "e.weight")
    return out.withColumn("contribution", (F.col("res").cast("decimal(10,0)") * F.col("weight")).cast("decimal(10,2)"))


def risk_case_matrix_long(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return matrix_long(score(Lake(spark, base), as_of))


def monthly_summary(dim: DataFrame, scores: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Gap-free months from first deposit to the month before ``as_of``; 1.00 where no score row."""
    players = dim.where(F.col("Camada_deposito").isNotNull()).select(
        "partner_id", "partner_player_id", F.col("Camada_deposito").alias("FTD"))
    spine = month_spine(players, "FTD", prev_month_start(as_of))
    s = scores.select("partner_player_id", F.col("mes").alias("periodo"), "Resultado")
    out = spine.join(s, ["partner_player_id", "periodo"], "left")
    return out.select("partner_id", "partner_player_id", "periodo", "FTD",
                      F.coalesce("Resultado", F.lit(Decimal("1.00"))).cast("decimal(10,2)").alias("Resultado"))


def risk_monthly_summary(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lake = Lake(spark, base)
    return monthly_summary(dimension_keys(lake, as_of), score(lake, as_of), as_of)


def top_risk(scores: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest scores per tenant and month (ties: house losses first, then key)."""
    order = [F.col("Resultado").desc(), F.col("GGR").asc(), F.col("partner_player_id").asc()]
    r = top_k_per_group(scores, ["partner_id", "mes"], order, k, tiebreak_col="partner_player_id")
    return r.select("partner_id", "mes", "rank", "partner_player_id", "Resultado", "GGR",
                    *[f"Res{i}" for i in range(1, 9)])


def top_risk_players(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return top_risk(score(Lake(spark, base), as_of))
