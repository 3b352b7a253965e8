"""Landing sources: hand-kept lists as delimited text, and the current-period switch."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from betlake.sources.lake import Lake, ReplicaLake
from betlake.sources.layered import LayeredTable
from betlake.sources.schemas import SCHEMAS


@pytest.fixture
def landing():
    return tempfile.mkdtemp(prefix="landing-", dir="/tmp")


def test_vip_list_read_from_semicolon_text(spark, landing):
    # made-up VIP rows: a zero-padded reference, one with a leading blank, a missing segment
    with open(os.path.join(landing, "vip_list.csv"), "w", encoding="utf-8") as f:
        f.write("instance;player_ref;segment\n")
        f.write("DW0;00000000000007;Oro\n")
        f.write("DW1; 42;PLATINO\n")
        f.write("DW3;99;\n")
    got = [tuple(r) for r in Lake(spark, landing).vip_list.collect()]
    assert got == [("DW0", "00000000000007", "Oro"), ("DW1", " 42", "PLATINO"), ("DW3", "99", None)]


def test_delimited_header_must_match_declared_columns(spark, landing):
    with open(os.path.join(landing, "vip_list.csv"), "w", encoding="utf-8") as f:
        f.write("player_ref;instance;segment\n7;DW0;Oro\n")
    with pytest.raises(Exception):
        Lake(spark, landing).vip_list.collect()


def test_period_year_reads_only_that_partition(spark, landing):
    rows = [("111", 1, Decimal("10.00"), 2024), ("112", 1, Decimal("20.00"), 2025), ("113", 8, None, 2025)]
    df = spark.createDataFrame(rows, "partner_player_id string, balance_type_id int, "
                                     "balance_amount decimal(15,2), Year int")
    df.write.partitionBy("Year").parquet(os.path.join(landing, "wallet_balances.parquet"))
    current = Lake(spark, landing, period_year=2025).wallet_balances
    assert sorted(r.partner_player_id for r in current.collect()) == ["112", "113"]
    assert current.columns == SCHEMAS["wallet_balances"].fieldNames()
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Year" in plan and "= 2025)" in plan
    history = Lake(spark, landing).wallet_balances
    assert history.count() == 3


def test_replica_folders_make_one_table(spark, landing, data_root):
    whole = Lake(spark, f"{data_root}/sf0.001")
    for dw in range(4):
        whole.coupons.where(f"dw = {dw}").drop("dw").write.parquet(f"{landing}/{dw}/coupons.parquet")
    lake = ReplicaLake(spark, whole.base, {dw: f"{landing}/{dw}" for dw in range(4)})
    assert lake.coupons.exceptAll(whole.coupons).isEmpty() and lake.coupons.count() == whole.coupons.count()
    assert lake.ledger.count() == whole.ledger.count()


def test_layered_table_lies_in_order_of_the_day(spark, landing):
    table = LayeredTable(spark, f"{landing}/t", ["k"], "day")
    days = spark.range(20_000).selectExpr("uuid() AS k", "date_add(DATE'2024-01-01', int(hash(id) % 300)) AS day")
    small = {"advisoryPartitionSizeInBytes": "100k", "coalescePartitions.minPartitionSize": "10k", "coalescePartitions.parallelismFirst": "false"}
    for name, value in small.items():
        spark.conf.set(f"spark.sql.adaptive.{name}", value)
    try:
        table.commit(days)
    finally:
        for name in small:
            spark.conf.unset(f"spark.sql.adaptive.{name}")
    files = table.read().groupBy(F.input_file_name().alias("f")).agg(F.min("day").alias("a"), F.max("day").alias("b"), F.count("*").alias("n"))
    files = files.orderBy("a").collect()
    assert 4 <= len(files) <= 20 and max(f.n for f in files) < 4 * min(f.n for f in files)
    assert all(x.b <= y.a for x, y in zip(files, files[1:]))  # a day lies in one file, or in two at a border
