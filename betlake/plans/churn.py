"""Next-month churn model for active depositing players, trained on their lifecycle history.

Every month of a depositing player's lifecycle spine becomes one example: features describe the
player up to and including that month, the label says whether the following spine month was
inactive. A logistic regression is fitted with Spark ML on all labelled months except the last
one, which is held out to measure it (area under the ROC curve); the players active in the month
before ``as_of`` are then scored for the chance of being inactive in the month of ``as_of``.

All features are window functions over the per-player month spine (at most one row per calendar
month), so a heavy player weighs no more than any other in the shuffle or in a window partition.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from betlake.functions.keys import month_key, month_start
from betlake.plans.common import DEFAULT_AS_OF, prev_month_start
from betlake.plans.lifecycle import lifecycle
from betlake.plans.wallet import cash_player_month, deposit_cohort, ledger_player_month
from betlake.session import shared_dir
from betlake.sources.lake import Lake

# Model inputs, in the order the assembler stacks them.
FEATURES = [
    "tenure", "first_month", "prev_idle", "returns", "active_3", "active_6",
    "log_wagers", "log_stake", "log_stake_avg3", "stake_trend", "bonus_share",
    "log_deposit", "n_dep", "withdraw_share", "ggr_signed_log",
]


def _pos_log(c) -> F.Column:
    return F.log1p(F.greatest(c.cast("double"), F.lit(0.0)))


def churn_features(life: DataFrame, ledger_months: DataFrame, cash_months: DataFrame) -> DataFrame:
    """Features and next-month label for every active spine month.

    ``label`` is 1.0 when the player's next spine month is inactive, 0.0 when it is active and
    null for the last spine month, whose next month has not happened yet.
    """
    key = ["partner_player_id", "periodo"]
    lm = ledger_months.select("partner_player_id", F.col("mes").alias("periodo"), "wagers", "Ap_Eftvo", "Ap_Bono", "GGR")
    cm = cash_months.select("partner_player_id", F.col("mes").alias("periodo"), "Deposito", "Retiro", "n_dep")
    f = life.join(lm, key, "left").join(cm, key, "left")
    zero = F.lit(0).cast("double")
    stake = F.coalesce(F.col("Ap_Eftvo").cast("double"), zero) + F.coalesce(F.col("Ap_Bono").cast("double"), zero)
    dep = F.coalesce(F.col("Deposito").cast("double"), zero)
    wdr = F.coalesce(F.col("Retiro").cast("double"), zero)
    ggr = F.coalesce(F.col("GGR").cast("double"), zero)
    f = f.withColumn("_stake", stake)

    w = Window.partitionBy("partner_player_id").orderBy("periodo")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    act = F.col("activo").cast("int")
    next_active = F.lead("activo").over(w)
    avg3 = F.avg("_stake").over(w.rowsBetween(-2, Window.currentRow))
    f = f.select(
        "partner_player_id", "periodo", "activo", "Camada_deposito",
        (F.row_number().over(w) - 1).cast("double").alias("tenure"),
        (F.col("status") == "FTD").cast("double").alias("first_month"),
        F.coalesce(F.col("_prev_run"), F.lit(0)).cast("double").alias("prev_idle"),
        F.count(F.when(F.col("status") == "Recupero", 1)).over(upto).cast("double").alias("returns"),
        F.sum(act).over(w.rowsBetween(-2, Window.currentRow)).cast("double").alias("active_3"),
        F.sum(act).over(w.rowsBetween(-5, Window.currentRow)).cast("double").alias("active_6"),
        _pos_log(F.coalesce(F.col("wagers"), F.lit(0))).alias("log_wagers"),
        _pos_log(F.col("_stake")).alias("log_stake"),
        _pos_log(avg3).alias("log_stake_avg3"),
        (_pos_log(F.col("_stake")) - _pos_log(avg3)).alias("stake_trend"),
        (F.coalesce(F.col("Ap_Bono").cast("double"), zero) / (F.col("_stake") + 1.0)).alias("bonus_share"),
        _pos_log(dep).alias("log_deposit"),
        F.coalesce(F.col("n_dep"), F.lit(0)).cast("double").alias("n_dep"),
        (wdr / (dep + wdr + 1.0)).alias("withdraw_share"),
        (F.signum(ggr) * F.log1p(F.abs(ggr))).alias("ggr_signed_log"),
        F.when(next_active.isNotNull(), (~next_active).cast("double")).alias("label"),
    )
    return f.where(F.col("activo")).drop("activo")


def churn_pipeline(reg_param: float = 0.01, max_iter: int = 100) -> Pipeline:
    """Assembler and logistic regression; the fitted pipeline scores any feature frame.

    The regression standardizes features inside its optimizer (and reports coefficients on the
    original scale), so no separate scaling pass over the training rows is needed.
    """
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter,
                           standardization=True),
    ])


def _probability(scored: DataFrame) -> F.Column:
    return vector_to_array(scored["probability"])[1]


def churn_model(features: DataFrame, score_month: str, reg_param: float = 0.01):
    """Fit on labelled months before the held-out one and measure on the held-out month.

    ``score_month`` is the last spine month ('yyyy-MM'); the held-out month is the one before it,
    whose labels come from ``score_month``. Returns (fitted pipeline, held-out AUC or None when
    the held-out month has a single class).
    """
    holdout_month = month_key(F.add_months(month_start(F.lit(score_month)), -1))
    labelled = features.where(F.col("label").isNotNull())
    train = labelled.where(F.col("periodo") < holdout_month)
    held = labelled.where(F.col("periodo") == holdout_month)
    if train.isEmpty():
        raise ValueError(f"no labelled months before the held-out month of {score_month} to train on")
    model = churn_pipeline(reg_param).fit(train)
    classes = held.agg(F.countDistinct("label").alias("k")).first()["k"]
    auc = None
    if classes == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                            metricName="areaUnderROC").evaluate(model.transform(held))
    return model, auc


def churn_scores(ledger: DataFrame, cash: DataFrame, as_of=DEFAULT_AS_OF, reg_param: float = 0.01) -> DataFrame:
    """Churn probability for every player active in the month before ``as_of``.

    The lifecycle and the features read the player-month aggregates with different columns,
    which defeats exchange reuse, so the aggregates are checkpointed once and the ledger is scanned
    once. The feature rows are checkpointed too: the fit passes over them once per iteration, and a
    lost executor then re-reads files instead of recomputing the lifecycle.
    """
    shared_dir(ledger.sparkSession)
    coh = deposit_cohort(cash)
    lm = ledger_player_month(ledger).checkpoint()
    cm = cash_player_month(cash).checkpoint()
    life = lifecycle(ledger, cash, as_of, cohort=coh, ledger_months=lm, cash_months=cm)
    feats = churn_features(life, lm, cm).checkpoint()
    last = prev_month_start(as_of)
    score_month = f"{last.year:04d}-{last.month:02d}"
    model, auc = churn_model(feats, score_month, reg_param)
    current = feats.where(F.col("periodo") == score_month)
    scored = model.transform(current)
    scored = scored.select("partner_player_id", "periodo", _probability(scored).alias("churn_probability"))
    return scored.join(coh.select("partner_player_id", "partner_id"), "partner_player_id", "left").select(
        "partner_player_id", "partner_id", F.col("periodo").alias("activity_month"),
        month_key(F.add_months(month_start("periodo"), 1)).alias("churn_month"),
        "churn_probability", F.lit(auc).cast("double").alias("holdout_auc"))


def churn_next_month_model(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lake = Lake(spark, base)
    return churn_scores(lake.ledger, lake.cash_transactions, as_of)
