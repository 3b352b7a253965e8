"""Loads into stored tables: wager fact full/incremental loads, backfills, dictionary upsert,
daily ledger refresh, and the nightly run that chains them.

Every write goes through ``StoredTable.commit``: the new content is staged as a complete version
and becomes current in one step, so a stopped job leaves the previous version in place and a
restart recomputes from the sources.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betlake.plans.common import DEFAULT_AS_OF, MONEY_SUM, as_date, default_run_ts, dsum
from betlake.plans.players import dimension_keys, publish_dimension
from betlake.plans.quality import replica_health
from betlake.plans.risk import monthly_summary, score
from betlake.plans.wagers import (
    FACT_COLUMNS, fact, fact_rows, full_dictionary, merge_dictionaries, observed_dictionary, touched_since,
)
from betlake.session import shared_dir
from betlake.sources.lake import Lake
from betlake.sources.layered import LayeredTable
from betlake.sources.store import StoredTable
from betlake.operators.rows import drop_copies

FACT_KEY = ["partner_coupon_row_id", "partner_event_id", "balance_type_id", "operation_type_id"]
STAMP = "fecha_actualizacion"


def fresh_store(spark: SparkSession, name: str) -> str:
    """A new folder for one run's stored tables, under the cluster's shared folder."""
    return f"{shared_dir(spark)}/betlake/{name}-{uuid.uuid4().hex[:12]}"


def _ts(run_ts) -> F.Column:
    return F.lit(run_ts).cast("timestamp")


def _day(d) -> F.Column:
    return F.lit(as_date(d)).cast("date")


def _midnight(d) -> F.Column:
    return F.lit(as_date(d)).cast("timestamp_ntz")


# ---------------------------------------------------------------- wager fact loads
def full_refresh(lake: Lake, table: StoredTable, as_of=DEFAULT_AS_OF, run_ts=None, tag: str = "") -> bool:
    """First load: when the target is missing or empty, write every fact row created before
    ``as_of`` with the load stamp. Returns False (and writes nothing) when the target has rows."""
    if not table.is_empty():
        return False
    rows = fact(lake, as_of).where(F.col("created_date") < _midnight(as_of))
    table.commit(rows.withColumn(STAMP, _ts(run_ts or default_run_ts(as_of))), tag)
    return True


class DuplicateSourceKeys(ValueError):
    """The recomputed window holds two rows with one merge key."""


def _key_match(left: DataFrame, right: DataFrame, cols: list[str]):
    return [left[c].eqNullSafe(right[c]) for c in cols]


def fact_table(spark: SparkSession, path: str) -> LayeredTable:
    """The stored wager fact."""
    return LayeredTable(spark, path, FACT_KEY, "fecha")


def incremental_upsert(lake: Lake, table: LayeredTable, as_of=DEFAULT_AS_OF, days: int = 10, run_ts=None,
                       tag: str = "", fold_after: int = 60) -> None:
    """Daily load: recompute the recent window and upsert it by (leg, event, balance, operation).

    New content = stored rows outside the window whose key the window does not hold, plus every
    recomputed window row; a recomputed row identical to a stored one keeps its old stamp (the
    change set gets ``run_ts``). Duplicate recomputed keys abort before anything is written.

    The window's rows are computed from the coupons it touches, and only the table's recent part is
    written. Once that reaches back more than ``fold_after`` days, it is folded into the base first.
    """
    run_ts = run_ts or default_run_ts(as_of)
    lo = as_date(as_of) - dt.timedelta(days=int(days))
    cut = table.cut()
    if cut and (as_date(as_of) - cut).days > max(fold_after, int(days)):
        table.commit(table.read(), table.tag())
        cut = None
    in_window = table.after(lo) & (F.col("created_date") < _midnight(as_of))
    computed = fact(touched_since(lake, lo), as_of).where(in_window).select(*FACT_COLUMNS).checkpoint()  # read three times below
    if not computed.groupBy(*FACT_KEY).count().where("count > 1").isEmpty():
        raise DuplicateSourceKeys("recomputed window holds duplicate merge keys; stored table left unchanged")
    cut = min(cut or lo, lo)
    stored = table.read().where(table.after(cut))
    # a stored row identical to a recomputed one has the same dates, so it lies in the window too
    old = stored.where(in_window).select(*FACT_COLUMNS, F.col(STAMP).alias("_old"))
    same = old.groupBy(*FACT_COLUMNS).agg(F.min("_old").alias("_old"))
    n, o = computed.alias("n"), same.alias("o")
    stamped = n.join(o, _key_match(n, o, FACT_COLUMNS), "left")
    stamped = stamped.select(*[F.col(f"n.{c}") for c in FACT_COLUMNS],
                             F.coalesce(F.col("o._old"), _ts(run_ts)).alias(STAMP))
    kept = table.without_keys(stored.where(~F.coalesce(in_window, F.lit(False))), computed)
    table.commit_recent(kept.select(*FACT_COLUMNS, STAMP).unionByName(stamped), cut, tag)


def change_set(lake: Lake, as_of=DEFAULT_AS_OF, days: int = 15, stored_lag_days: int = 20) -> DataFrame:
    """Rows of the fact computed at ``as_of`` that the fact computed ``stored_lag_days`` earlier
    does not hold, over all fact columns, both within the window.

    Both facts hold distinct rows and differ in the settlement state alone, so one build with both
    states serves: rows equal but for it are grouped, and states they had before are struck out.
    """
    lo = as_date(as_of) - dt.timedelta(days=int(days))
    rows = fact_rows(touched_since(lake, lo), resolucion=as_of, before=as_date(as_of) - dt.timedelta(days=stored_lag_days))
    rest = [c for c in FACT_COLUMNS if c != "resolucion"]
    new = F.array_except(F.collect_set("resolucion"), F.collect_set("before"))
    return rows.where(F.col("fecha") > F.lit(lo)).groupBy(*rest).agg(new.alias("new")).withColumn(
        "resolucion", F.explode("new")).select(*FACT_COLUMNS)


def delete_recent(table: LayeredTable, as_of=DEFAULT_AS_OF, days: int = 10) -> None:
    """Remove stored rows dated after ``as_of - days`` (undated rows stay), committed atomically.

    The base's files stay as they are; the recent part hides what is removed.
    """
    last = as_date(as_of) - dt.timedelta(days=int(days))
    cut = min(table.cut() or last, last)
    table.commit_recent(table.read().where(table.after(cut) & ~table.after(last)), cut)


def year_backfill(lake: Lake, table: StoredTable, year: int, as_of=DEFAULT_AS_OF) -> None:
    """Replace exactly the rows of calendar ``year`` with a recomputation; other rows untouched."""
    s = table.read()
    y = F.year("fecha")
    others = s.where(F.col("fecha").isNull() | (y != year))
    fresh = fact(lake, as_of).where(y == year)
    cols = [c for c in s.columns]
    for c in cols:
        if c not in fresh.columns:
            fresh = fresh.withColumn(c, F.lit(None).cast(s.schema[c].dataType))
    table.commit(others.unionByName(fresh.select(*cols)))


# ---------------------------------------------------------------- dictionary load
def dictionary_load(coupons: DataFrame, facts: DataFrame, table: StoredTable, tag: str = "") -> None:
    """Merge the full dictionary with the codes observed in ``facts`` and upsert them by code (first load overwrites)."""
    merged = merge_dictionaries(full_dictionary(coupons), observed_dictionary(facts))
    if table.is_empty():
        table.commit(merged, tag)
        return
    kept = table.read().join(merged.select("diccionario_aadd"), "diccionario_aadd", "left_anti")
    table.commit(kept.unionByName(merged), tag)


# ---------------------------------------------------------------- ledger daily refresh
def daily_totals(ledger: DataFrame) -> DataFrame:
    op, amt = F.col("operation_type_id"), F.col("movement_amount")
    return ledger.groupBy("partner_id", "service_legal_type", F.to_date("fecha_operacion").alias("dia")).agg(
        dsum(-amt, op == 4).alias("stakes"), dsum(amt, op == 3).alias("prizes"),
        F.count(F.lit(1)).alias("rows")).withColumn(
        "ggr", (F.col("stakes") - F.col("prizes")).cast(MONEY_SUM)).select(
        "partner_id", "service_legal_type", "dia", "stakes", "prizes", "ggr", "rows")


def late_window_refresh(ledger: DataFrame, table: StoredTable, as_of=DEFAULT_AS_OF, days: int = 45) -> None:
    """Replace every stored day that has a row loaded in the last ``days`` days before ``as_of``.

    Such a day is recomputed over all its rows loaded before ``as_of``, however old it is, so a very late row
    still corrects it; other days stay as stored. The first run computes every day.
    """
    rows = ledger.where(F.col("loaded_at") < _midnight(as_of))
    if table.is_empty():
        table.commit(daily_totals(drop_copies(rows)))
        return
    day = F.to_date("fecha_operacion")
    late = F.col("loaded_at") >= _midnight(as_date(as_of) - dt.timedelta(days=int(days)))
    days_hit = F.broadcast(rows.where(late).select(day.alias("dia")).distinct())  # calendar days: some thousands at most
    fresh = daily_totals(drop_copies(rows.join(days_hit, day.eqNullSafe(F.col("dia")), "left_semi")))
    kept = table.read()
    kept = kept.join(days_hit.select(F.col("dia").alias("_dia")), F.col("dia").eqNullSafe(F.col("_dia")), "left_anti")
    table.commit(kept.unionByName(fresh))


# ---------------------------------------------------------------- quarantine sink
def write_quarantine(flagged: DataFrame, store: str) -> DataFrame:
    """Write clean rows and quarantined rows (with reason) to their tables; return both."""
    spark = flagged.sparkSession
    q, c = StoredTable(spark, f"{store}/ledger_quarantine"), StoredTable(spark, f"{store}/ledger_clean")
    q.commit(flagged.where(F.col("reason").isNotNull()))
    c.commit(flagged.where(F.col("reason").isNull()).drop("reason"))
    return q.read().unionByName(c.read().withColumn("reason", F.lit(None).cast("string")))


# ---------------------------------------------------------------- nightly run
TARGETS = ["wager_fact", "wager_code_dictionary", "player_dimension", "risk_score", "risk_monthly_summary"]


def nightly_run(lake: Lake, store: str, as_of=DEFAULT_AS_OF, run_ts=None, days: int = 10) -> DataFrame:
    """Load the five targets in dependency order and return the run report.

    Each finished target is recorded in a run log keyed by (as_of, run_ts); a restarted run skips
    targets already recorded, so a stop anywhere followed by a rerun ends with the same tables and
    report as an uninterrupted run.
    """
    spark = lake.spark
    run_ts = run_ts or default_run_ts(as_of)
    run_id = f"{as_date(as_of).isoformat()}_{run_ts:%Y%m%dT%H%M%S}"
    log = StoredTable(spark, f"{store}/_run_log/{run_id}")
    done = {r["target"]: r for r in log.read().collect()} if log.exists() else {}
    report = list(done.values())

    def record(target, mode, t: StoredTable):
        report.append({"target": target, "mode": mode, "rows": t.read().count()})
        log.commit(spark.createDataFrame(report, "target string, mode string, rows bigint"))

    def stored_mode(t: StoredTable) -> str | None:
        """How this run stored the table before it was stopped, if it did."""
        run, _, mode = (t.tag() or "").partition(" ")
        return mode if run == run_id else None

    t_fact = fact_table(spark, f"{store}/wager_fact")
    if "wager_fact" not in done:
        mode = stored_mode(t_fact)
        if not mode:
            mode = "full_refresh" if t_fact.is_empty() else "incremental_upsert"
            if mode == "full_refresh":
                full_refresh(lake, t_fact, as_of, run_ts, f"{run_id} {mode}")
            else:
                incremental_upsert(lake, t_fact, as_of, days, run_ts, f"{run_id} {mode}")
        record("wager_fact", mode, t_fact)
    t_dic = StoredTable(spark, f"{store}/wager_code_dictionary")
    if "wager_code_dictionary" not in done:
        mode = stored_mode(t_dic)
        if not mode:
            mode = "full_refresh" if t_dic.is_empty() else "upsert"
            dictionary_load(lake.coupons, t_fact.read(), t_dic, f"{run_id} {mode}")
        record("wager_code_dictionary", mode, t_dic)
    t_dim = StoredTable(spark, f"{store}/player_dimension")
    if "player_dimension" not in done:
        publish_dimension(lake, store, as_of, run_ts)
        record("player_dimension", "overwrite", t_dim)
    t_risk = StoredTable(spark, f"{store}/risk_score")
    if "risk_score" not in done:
        t_risk.replace(score(lake, as_of))
        record("risk_score", "overwrite", t_risk)
    t_sum = StoredTable(spark, f"{store}/risk_monthly_summary")
    if "risk_monthly_summary" not in done:
        t_sum.commit(monthly_summary(t_dim.read(), t_risk.read(), as_of))
        record("risk_monthly_summary", "overwrite", t_sum)
    return log.read()


def publish_to_catalog(spark: SparkSession, store: str, database: str) -> list[str]:
    """Make the nightly targets under ``store`` tables of a catalog's ``database``, replacing data and schema.

    Returns the names of the tables written; targets that no run has stored yet are left out.
    """
    names = []
    for target in TARGETS:
        path = f"{store}/{target}"
        table = fact_table(spark, path) if target == "wager_fact" else StoredTable(spark, path)
        if table.exists():
            table.read().hint("rebalance").write.mode("overwrite").saveAsTable(f"{database}.{target}")
            names.append(target)
    return names


# ---------------------------------------------------------------- entry points
def _stamp_from(run_ts, as_of):
    return run_ts or default_run_ts(as_of)


def wager_fact_full_refresh(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, run_ts=None) -> DataFrame:
    t = fact_table(spark, f"{fresh_store(spark, 'wager_fact_full_refresh')}/wager_fact")
    full_refresh(Lake(spark, base), t, as_of, _stamp_from(run_ts, as_of))
    return t.read().select("partner_coupon_row_id", "partner_event_id", "balance_type_id", "operation_type_id",
                           "created_date", "fecha", "partner_player_id", "row_amount", "resolucion",
                           "diccionario_aadd", STAMP)


def _seeded_fact(spark, lake, name, as_of, stamp, transform=None) -> LayeredTable:
    t = fact_table(spark, f"{fresh_store(spark, name)}/wager_fact")
    rows = fact(lake, as_of).select(*FACT_COLUMNS)
    if transform is not None:
        rows = transform(rows)
    t.commit(rows.withColumn(STAMP, _ts(stamp)))
    return t


def wager_fact_incremental_upsert(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, days: int = 10,
                                  run_ts=None) -> DataFrame:
    lake = Lake(spark, base)
    run_ts = _stamp_from(run_ts, as_of)
    t = _seeded_fact(spark, lake, "wager_fact_incremental_upsert", as_of, run_ts - dt.timedelta(days=1))
    incremental_upsert(lake, t, as_of, days, run_ts)
    return t.read().select(*FACT_KEY, "fecha", "row_amount", "resolucion", STAMP)


def wager_fact_change_set(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, days: int = 15) -> DataFrame:
    return change_set(Lake(spark, base), as_of, days).select(
        *FACT_KEY, "fecha", "row_amount", "resolucion", "diccionario_aadd")


def wager_fact_delete_recent(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
    lake = Lake(spark, base)
    t = _seeded_fact(spark, lake, "wager_fact_delete_recent", as_of, default_run_ts(as_of))
    delete_recent(t, as_of, days)
    return t.read().select(*FACT_KEY, "fecha", "row_amount")


def wager_fact_year_backfill(spark: SparkSession, base: str, year: int = 2024, as_of=DEFAULT_AS_OF) -> DataFrame:
    lake = Lake(spark, base)

    def stale(rows):
        doubled = F.when(F.year("fecha") == year, (F.col("row_amount") * 2).cast("decimal(15,2)")).otherwise(
            F.col("row_amount"))
        return rows.withColumn("row_amount", doubled)
    t = _seeded_fact(spark, lake, "wager_fact_year_backfill", as_of, default_run_ts(as_of), stale)
    year_backfill(lake, t, year, as_of)
    return t.read().select(*FACT_KEY, "fecha", "row_amount")


def wager_code_dictionary_load(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = StoredTable(spark, f"{fresh_store(spark, 'wager_code_dictionary_load')}/wager_code_dictionary")
    lake = Lake(spark, base)
    dictionary_load(lake.coupons, fact(lake, as_of), t)
    return t.read()


def ledger_late_window_refresh(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, days: int = 45) -> DataFrame:
    lake = Lake(spark, base)
    t = StoredTable(spark, f"{fresh_store(spark, 'ledger_late_window_refresh')}/ledger_daily")
    late_window_refresh(lake.ledger, t, as_date(as_of) - dt.timedelta(days=1), days)
    late_window_refresh(lake.ledger, t, as_of, days)
    return t.read()


def player_dimension_publish(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, run_ts=None) -> DataFrame:
    return publish_dimension(Lake(spark, base), fresh_store(spark, "player_dimension_publish"), as_of, run_ts)


def nightly_refresh_run(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, run_ts=None, store: str | None = None) -> DataFrame:
    """The report of a nightly run; a stopped one resumes if it is given its ``store`` again."""
    return nightly_run(Lake(spark, base), store or fresh_store(spark, "nightly_refresh_run"), as_of, run_ts)


def _published(spark: SparkSession, name: str, rows: DataFrame, store: str | None) -> DataFrame:
    """Replace the stored table ``name`` by ``rows`` and return what is stored."""
    t = StoredTable(spark, f"{store or fresh_store(spark, name)}/{name}")
    t.replace(rows.hint("rebalance"))
    return t.read()


def risk_score(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """The risk matrix as stored; columns that earlier versions had stay."""
    return _published(spark, "risk_score", score(Lake(spark, base), as_of), store)


def risk_monthly_summary(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """The gap-free monthly summary as stored."""
    lake = Lake(spark, base)
    return _published(spark, "risk_monthly_summary", monthly_summary(dimension_keys(lake, as_of), score(lake, as_of), as_of), store)


def legacy_replica_health(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """The health report of the replicas as stored."""
    return _published(spark, "legacy_replica_health", replica_health(Lake(spark, base)), store)
