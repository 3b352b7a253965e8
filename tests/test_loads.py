"""Stored-table loads: atomic versions, first load, upsert rules, duplicate keys, deletes, backfill,
change set and a resumable nightly run, on the smallest tables."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from betlake.plans import loads
from betlake.plans.loads import FACT_COLUMNS, FACT_KEY, DuplicateSourceKeys
from betlake.plans.wagers import fact
from betlake.sources.lake import Lake

AS_OF = dt.date(2025, 7, 1)
RUN = dt.datetime(2025, 7, 1, 3, 0)


@pytest.fixture
def store():
    return tempfile.mkdtemp(prefix="store-", dir="/tmp")


@pytest.fixture(scope="module")
def lake(spark, data_root):
    return Lake(spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def lake01(spark, data_root):
    return Lake(spark, f"{data_root}/sf0.01")


def rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_full_refresh_only_on_empty_target_and_reproducible(spark, lake, store):
    t = loads.fact_table(spark, f"{store}/fact")
    assert loads.full_refresh(lake, t, AS_OF, RUN)
    first = rows(t.read(), FACT_COLUMNS + ["fecha_actualizacion"])
    assert all(r.created_date < dt.datetime(2025, 7, 1) for r in t.read().select("created_date").collect())
    assert not loads.full_refresh(lake, t, AS_OF, RUN)
    t2 = loads.fact_table(spark, f"{store}/fact2")
    loads.full_refresh(lake, t2, AS_OF, RUN)
    assert rows(t2.read(), FACT_COLUMNS + ["fecha_actualizacion"]) == first


def test_incremental_upsert_rules(spark, lake01, store):
    lake = lake01
    old_ts = RUN - dt.timedelta(days=1)
    built = fact(lake, AS_OF).select(*FACT_COLUMNS)
    lo = AS_OF - dt.timedelta(days=10)
    window = built.where((F.col("fecha") > F.lit(lo)) & (F.col("created_date") < F.lit(dt.datetime(2025, 7, 1))))
    w_rows = window.orderBy(*FACT_KEY).collect()
    assert len(w_rows) >= 3
    changed_key = tuple(w_rows[0][k] for k in FACT_KEY)
    moved_key = tuple(w_rows[1][k] for k in FACT_KEY)
    # stored table: one window row with a stale amount, one window key stored under an old date,
    # one window row missing
    stale = built.withColumn("row_amount", F.when(
        (F.col("partner_coupon_row_id") == changed_key[0]) & (F.col("partner_event_id") == changed_key[1])
        & (F.col("balance_type_id") == changed_key[2]) & (F.col("operation_type_id") == changed_key[3]),
        (F.col("row_amount") + 1).cast("decimal(15,2)")).otherwise(F.col("row_amount")))
    is_moved = ((F.col("partner_coupon_row_id") == moved_key[0]) & (F.col("partner_event_id") == moved_key[1])
                & (F.col("balance_type_id") == moved_key[2]) & (F.col("operation_type_id") == moved_key[3]))
    stale = stale.withColumn("fecha", F.when(is_moved, F.lit(dt.date(2020, 1, 1))).otherwise(F.col("fecha")))
    missing = w_rows[2]
    stale = stale.where(~((F.col("partner_coupon_row_id") == missing.partner_coupon_row_id)
                          & (F.col("row_id") == missing.row_id) & (F.col("balance_type_id") == missing.balance_type_id)
                          & (F.col("operation_type_id") == missing.operation_type_id)))
    t = loads.fact_table(spark, f"{store}/fact")
    t.commit(stale.withColumn("fecha_actualizacion", F.lit(old_ts).cast("timestamp")))
    loads.incremental_upsert(lake, t, AS_OF, 10, RUN)
    after = t.read()
    keys = Counter(tuple(r) for r in after.select(*FACT_KEY).collect())
    assert keys[moved_key] == 1, "a key stored outside the window is replaced, not duplicated"
    assert keys[changed_key] == 1
    stamp = {tuple(r[k] for k in FACT_KEY): r.fecha_actualizacion for r in after.collect()}
    assert stamp[changed_key] == RUN and stamp[moved_key] == RUN
    assert stamp[tuple(missing[k] for k in FACT_KEY)] == RUN
    assert sum(1 for v in stamp.values() if v == RUN) == 3
    # the content equals the freshly built fact (within and outside the window)
    assert rows(after, FACT_COLUMNS) == rows(built, FACT_COLUMNS)
    # running again changes nothing, not even stamps
    before = rows(after, FACT_COLUMNS + ["fecha_actualizacion"])
    loads.incremental_upsert(lake, t, AS_OF, 10, RUN + dt.timedelta(hours=1))
    assert rows(t.read(), FACT_COLUMNS + ["fecha_actualizacion"]) == before


def _landing_copy(spark, src, dst, tables, edit=None):
    for name in tables:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if edit and name in edit:
            df = edit[name](df)
        df.write.parquet(f"{dst}/{name}.parquet")


def test_duplicate_source_keys_abort_and_leave_store_unchanged(spark, lake, data_root, store):
    t = loads.fact_table(spark, f"{store}/fact")
    built = fact(lake, AS_OF, keep_dw=True)
    t.commit(built.drop("dw").withColumn("fecha_actualizacion", F.lit(RUN).cast("timestamp")))
    version = t.version()
    # made up for the test: a second cash movement on a recent stake operation, which gives two
    # computed rows with one merge key
    lo = AS_OF - dt.timedelta(days=10)
    target = (built.where((F.col("fecha") > F.lit(lo)) & (F.col("operation_type_id") == 4)
                          & (F.col("created_date") < F.lit(dt.datetime(2025, 7, 1)))
                          & (F.col("balance_type_id") == 1)).select("dw", "coupon_id").first())
    assert target is not None
    ops = spark.read.parquet(f"{data_root}/sf0.001/wallet_operations.parquet")
    op = ops.where((F.col("event_reference") == target.coupon_id) & (F.col("dw") == target.dw)
                   & (F.col("type") == 4)).first()

    def extra_movement(df):
        add = spark.createDataFrame([(op.id, op.dw, -3.33, 1)], "operation bigint, dw int, amount double, balance_type int")
        return df.unionByName(add.select("operation", "dw", F.col("amount").cast("decimal(15,2)").alias("amount"),
                                         "balance_type"))
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    _landing_copy(spark, f"{data_root}/sf0.001", landing,
                  ["punters", "sport_events", "coupons", "combinations", "coupon_rows", "wallet_operations",
                   "wallet_movements"], {"wallet_movements": extra_movement})
    with pytest.raises(DuplicateSourceKeys):
        loads.incremental_upsert(Lake(spark, landing), t, AS_OF, 10, RUN)
    assert t.version() == version


def test_delete_recent_and_year_backfill(spark, lake, store):
    t = loads.fact_table(spark, f"{store}/fact")
    built = fact(lake, AS_OF).select(*FACT_COLUMNS)
    t.commit(built)
    loads.delete_recent(t, AS_OF, 10)
    cut = AS_OF - dt.timedelta(days=10)
    assert rows(t.read(), FACT_COLUMNS) == rows(built.where(F.col("fecha").isNull() | (F.col("fecha") <= F.lit(cut))),
                                                FACT_COLUMNS)
    t2 = loads.fact_table(spark, f"{store}/fact2")
    t2.commit(built.withColumn("row_amount", F.when(F.year("fecha") == 2024, (F.col("row_amount") * 2).cast("decimal(15,2)"))
                               .otherwise(F.col("row_amount"))))
    loads.year_backfill(lake, t2, 2024, AS_OF)
    assert rows(t2.read(), FACT_COLUMNS) == rows(built, FACT_COLUMNS)


def files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names}


def test_nights_rewrite_the_recent_part_alone(spark, lake, store):
    """Three nights with a growing source end like a full build, and the base's files stay as they were."""
    t = loads.fact_table(spark, f"{store}/fact")
    first = AS_OF - dt.timedelta(days=12)
    loads.full_refresh(lake, t, first, RUN)
    base = files(t.version_path(1))
    for as_of in (first + dt.timedelta(days=4), first + dt.timedelta(days=8), AS_OF):
        loads.incremental_upsert(lake, t, as_of, 10, RUN)
        assert t.version() == 1 and files(t.version_path(1)) == base
        recent = t.recent.read().where("_live")
        assert recent.where(~(F.col("fecha") > F.lit(first - dt.timedelta(days=10)))).isEmpty()
    got, want = t.read(), fact(lake, AS_OF).where(F.col("created_date") < F.lit(dt.datetime(2025, 7, 1)))
    lo = F.lit(AS_OF - dt.timedelta(days=10))
    assert rows(got.where(F.col("fecha") > lo), FACT_COLUMNS) == rows(want.where(F.col("fecha") > lo), FACT_COLUMNS)
    assert rows(got, FACT_KEY) == rows(want, FACT_KEY)
    before = rows(got, got.columns)
    loads.incremental_upsert(lake, t, AS_OF, 10, RUN, fold_after=5)  # folds the parts first
    assert t.version() == 2 and rows(t.read(), got.columns) == before


def test_a_removed_row_does_not_uncover_the_one_it_replaced(spark, store):
    from betlake.sources.layered import LayeredTable
    t = LayeredTable(spark, f"{store}/t", ["k"], "day")
    day = lambda n: dt.date(2025, 1, n)
    frame = lambda *r: spark.createDataFrame(r, "k int, day date, v string") if r else spark.createDataFrame([], "k int, day date, v string")
    t.commit(frame((1, day(1), "old"), (2, day(2), "stays"), (3, day(9), "cut"), (None, None, "undated")))
    t.commit_recent(frame((1, day(8), "new")), day(5))
    assert rows(t.read(), ["k", "v"]) == Counter({(1, "new"): 1, (2, "stays"): 1, (None, "undated"): 1})
    t.commit_recent(frame(), day(5), "second")
    assert rows(t.read(), ["k", "v"]) == Counter({(2, "stays"): 1, (None, "undated"): 1}) and t.tag() == "second"
    t.commit(frame((7, day(9), "whole")))
    assert rows(t.read(), ["k", "v"]) == Counter({(7, "whole"): 1})


def test_window_inputs_hold_all_that_the_window_needs(spark, lake01):
    from betlake.plans.wagers import touched_since
    lo = AS_OF - dt.timedelta(days=30)
    cut = touched_since(lake01, lo)
    assert rows(fact(cut, AS_OF).where(F.col("fecha") > F.lit(lo)), FACT_COLUMNS) == rows(
        fact(lake01, AS_OF).where(F.col("fecha") > F.lit(lo)), FACT_COLUMNS)
    assert cut.wallet_movements.count() < lake01.wallet_movements.count() / 5


def test_change_set_is_multiset_difference(spark, lake):
    got = Counter(tuple(r) for r in loads.change_set(lake, AS_OF, 15).collect())
    lo = AS_OF - dt.timedelta(days=15)
    new = rows(fact(lake, AS_OF).where(F.col("fecha") > F.lit(lo)), FACT_COLUMNS)
    old = rows(fact(lake, AS_OF - dt.timedelta(days=20)).where(F.col("fecha") > F.lit(lo)), FACT_COLUMNS)
    assert got == new - old
