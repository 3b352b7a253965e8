import os
import tempfile

import pytest

from betlake.session import build_session

PROJECT_TABLES = ["punters", "sport_events", "coupons", "combinations", "coupon_rows", "wallet_operations",
                  "wallet_movements", "login_ips", "ledger", "cash_transactions", "wallet_balances", "vip_list"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="betlake-tests-", dir="/tmp")
    s = build_session("local[4]", 8, app="betlake-tests", extra={
        "spark.checkpoint.dir": f"{scratch}/checkpoint", "spark.driver.memory": "8g"})
    s.sparkContext.setCheckpointDir(f"{scratch}/checkpoint")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"


def duck_for(base):
    import duckdb
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con
