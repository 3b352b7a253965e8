"""Next-month churn model: features against a brute-force recount, held-out quality on built rows."""

import datetime as dt
import random
from decimal import Decimal

import pandas as pd
import pytest

from betlake.plans.churn import FEATURES, churn_features, churn_scores
from betlake.plans.lifecycle import lifecycle
from betlake.plans.wallet import cash_player_month, deposit_cohort, ledger_player_month
from betlake.sources.schemas import SCHEMAS

AS_OF = dt.date(2025, 7, 1)
MONTHS = pd.period_range("2024-01", "2025-06", freq="M")


def _activity(seed=7, players=240):
    """Made-up players for the test: steady ones, and ones that withdraw, fade and come back.

    Returns {player: [(month index, stake, deposit, withdrawal)]} for the active months.
    """
    rnd = random.Random(seed)
    acts = {}
    for p in range(players):
        key = f"11{1000 + p}"
        rows = []
        if p % 2 == 0:
            for m in range(len(MONTHS)):
                if m == 0 or rnd.random() > 0.04:
                    rows.append((m, 200 + rnd.randint(0, 50), 250, 0))
        else:
            m = rnd.randint(0, 2) if p % 4 == 1 else 0
            first = True
            while m < len(MONTHS):
                streak = rnd.randint(2, 6)
                for i in range(streak):
                    if m >= len(MONTHS):
                        break
                    last = i == streak - 1
                    stake = max(5, int(300 * (0.5 ** i)))
                    rows.append((m, stake, 300 if i == 0 or first else 0, 900 if last else 0))
                    first = False
                    m += 1
                m += rnd.randint(1, 4)
        acts[key] = rows
    return acts


def _frames(spark, acts):
    """Ledger wagers and approved cash rows; each player's first row holds the first deposit."""
    ledger, cash = [], []
    mid = 0
    for key, rows in acts.items():
        first_id = f"11-{key}-{rows[0][0]}"
        first_ts = None
        for m, stake, dep, wdr in rows:
            day = MONTHS[m].to_timestamp().to_pydatetime() + dt.timedelta(days=3, hours=12)
            first_ts = first_ts or day
            mid += 1
            ledger.append((mid, 11, key, "Casino Vivo", 4, 1, Decimal(-stake), day, day))
            if dep:
                cash.append((f"11-{key}-{m}", 11, key, first_id, first_ts, 1, 2, Decimal(dep), day, day, day.date()))
            if wdr:
                cash.append((f"11-{key}-w{m}", 11, key, first_id, first_ts, 2, 2, Decimal(wdr), day, day, day.date()))
    # odd rows: a row repeated verbatim, and a player who wagers in June but never deposited
    ledger.append(ledger[0])
    june = MONTHS[-1].to_timestamp().to_pydatetime() + dt.timedelta(days=5)
    ledger.append((mid + 1, 11, "119999", "Slots", 4, 1, Decimal("-10.00"), june, june))
    return (spark.createDataFrame(ledger, SCHEMAS["ledger"]),
            spark.createDataFrame(cash, SCHEMAS["cash_transactions"]))


def _brute_force(acts):
    """Per active month: tenure, idle months before it, returns so far, active in last 3, label."""
    out = []
    last = len(MONTHS) - 1
    for key, rows in acts.items():
        start = rows[0][0]
        active = {m for m, *_ in rows}
        returns = 0
        for m in range(start, last + 1):
            if m not in active:
                continue
            idle = 0
            while m - idle - 1 >= start and (m - idle - 1) not in active:
                idle += 1
            if m > start and idle > 0:
                returns += 1
            a3 = sum(1 for k in range(max(start, m - 2), m + 1) if k in active)
            label = None if m == last else float((m + 1) not in active)
            out.append((key, str(MONTHS[m]), float(m - start), float(idle), float(returns), float(a3), label))
    return pd.DataFrame(out, columns=["partner_player_id", "periodo", "tenure", "prev_idle", "returns",
                                      "active_3", "label"])


@pytest.fixture(scope="module")
def built(spark):
    acts = _activity()
    ledger, cash = _frames(spark, acts)
    return acts, ledger, cash


def test_features_match_brute_force(built):
    acts, ledger, cash = built
    coh = deposit_cohort(cash)
    lm, cm = ledger_player_month(ledger), cash_player_month(cash)
    life = lifecycle(ledger, cash, AS_OF, cohort=coh, ledger_months=lm, cash_months=cm)
    got = churn_features(life, lm, cm).toPandas()
    assert set(FEATURES) <= set(got.columns)
    assert got[FEATURES].notna().all().all()
    cols = ["partner_player_id", "periodo", "tenure", "prev_idle", "returns", "active_3", "label"]
    want = _brute_force(acts)
    a = got[cols].sort_values(["partner_player_id", "periodo"]).reset_index(drop=True)
    b = want[cols].sort_values(["partner_player_id", "periodo"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


def test_scores_every_active_player_and_beats_chance_on_held_out_month(built):
    acts, ledger, cash = built
    got = churn_scores(ledger, cash, AS_OF).toPandas()
    last = len(MONTHS) - 1
    active_last = sorted(k for k, rows in acts.items() if any(m == last for m, *_ in rows))
    assert sorted(got["partner_player_id"]) == active_last
    assert got["churn_probability"].between(0, 1).all()
    assert (got["activity_month"] == "2025-06").all() and (got["churn_month"] == "2025-07").all()
    assert got["holdout_auc"].iloc[0] > 0.8
    # players who withdrew in June leave in the built data; the model ranks them higher
    withdrew = {k for k, rows in acts.items() if any(m == last and w > 0 for m, _, _, w in rows)}
    hi = got[got["partner_player_id"].isin(withdrew)]["churn_probability"].mean()
    lo = got[~got["partner_player_id"].isin(withdrew)]["churn_probability"].mean()
    assert hi > lo


def test_too_little_history_is_an_error(built):
    _, ledger, cash = built
    with pytest.raises(ValueError, match="no labelled months"):
        churn_scores(ledger, cash, dt.date(2024, 3, 1))
