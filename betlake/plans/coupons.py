"""Coupon-level reports of the legacy sportsbook: settlement, exposure, channels, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betlake.functions.keys import month_key
from betlake.functions.labels import channel_label, second_of, settlement_status
from betlake.plans.common import DEFAULT_AS_OF, as_date, csum, dsum
from betlake.sources.lake import Lake

OPEN, CASHED_OUT = 3, 6
SETTLED = (4, 5, 6)


def _last_start(lake: Lake) -> DataFrame:
    """Latest fixture start of each coupon's legs."""
    legs = lake.coupon_rows.select("dw", "coupon", "event").distinct()
    ev = lake.sport_events.select("dw", F.col("id").alias("event"), "start_date")
    return legs.join(ev, ["dw", "event"]).groupBy("dw", "coupon").agg(F.max("start_date").alias("last_start"))


def settlement(lake: Lake, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Settlement state per coupon as of a date, with its last fixture start."""
    cp = lake.coupons.select("dw", F.col("id").alias("coupon")).distinct()
    res = lake.combinations.groupBy("dw", "coupon").agg(F.max("resolution_date").alias("resolution_date"))
    j = cp.join(res, ["dw", "coupon"], "left").join(_last_start(lake), ["dw", "coupon"], "left")
    return j.select("dw", F.col("coupon").alias("coupon_id"), "resolution_date", "last_start",
                    settlement_status("resolution_date", "last_start", as_of).alias("resolucion"))


def coupon_settlement_status(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return settlement(Lake(spark, base), as_of)


def size_mismatch(lake: Lake) -> DataFrame:
    """Combined/system coupons whose declared size differs from their legs, and coupons without legs."""
    co = lake.combinations.select("dw", "coupon", "size").distinct()
    legs = lake.coupon_rows.groupBy("dw", "coupon").agg(F.count_distinct("id").alias("legs"))
    j = co.join(legs, ["dw", "coupon"], "left").withColumn("legs", F.coalesce("legs", F.lit(0)).cast("bigint"))
    return j.where(((F.col("size") > 1) & (F.col("size") != F.col("legs"))) | (F.col("legs") == 0)).select(
        "dw", "coupon", "size", "legs")


def coupon_size_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return size_mismatch(Lake(spark, base))


def live_flag_audit(lake: Lake) -> DataFrame:
    """Legs whose recorded live flag disagrees with bet time vs fixture start (or cannot be derived)."""
    legs = lake.coupon_rows.select("dw", "id", "coupon", "event", "live_betting").distinct()
    cp = lake.coupons.select("dw", F.col("id").alias("coupon"), "created_date").distinct()
    ev = lake.sport_events.select("dw", F.col("id").alias("event"), "start_date").distinct()
    j = legs.join(cp, ["dw", "coupon"], "left").join(ev, ["dw", "event"], "left")
    derived = F.when(F.col("start_date").isNotNull() & F.col("created_date").isNotNull(),
                     F.when(second_of("created_date") >= second_of("start_date"), 1).otherwise(0))
    j = j.withColumn("derived_live", derived.cast("int"))
    return j.where(F.col("derived_live").isNull() | (F.col("derived_live") != F.col("live_betting"))).select(
        "dw", F.col("id").alias("row_id"), "live_betting", "derived_live")


def live_bet_flag_audit(spark: SparkSession, base: str) -> DataFrame:
    return live_flag_audit(Lake(spark, base))


def channel_mix(lake: Lake) -> DataFrame:
    """Coupons and stake per tenant, month and normalised channel (case-insensitive)."""
    cp = lake.coupons.select("dw", F.col("id").alias("coupon"), "player", "created_date", "channel").distinct()
    co = lake.combinations.select("dw", "coupon", "stake").distinct()
    pl = lake.punters.select("dw", F.col("id").alias("player"), "partner").distinct()
    j = cp.join(co, ["dw", "coupon"]).join(pl, ["dw", "player"])
    return j.groupBy(F.col("partner").alias("partner_id"), month_key("created_date").alias("mes"),
                     channel_label("channel", case_sensitive=False).alias("channel")).agg(
        F.count(F.lit(1)).alias("coupons"), dsum(F.col("stake")).alias("stake"))


def coupon_channel_mix(spark: SparkSession, base: str) -> DataFrame:
    return channel_mix(Lake(spark, base))


def late_resolution(lake: Lake, days: int = 15) -> DataFrame:
    """Coupons resolved more than ``days`` days after their last fixture started."""
    res = (lake.combinations.where(F.col("resolution_date").isNotNull())
           .groupBy("dw", "coupon").agg(F.max("resolution_date").alias("resolution_date")))
    j = res.join(_last_start(lake), ["dw", "coupon"])
    late = F.col("resolution_date") > F.col("last_start") + F.expr(f"INTERVAL {int(days)} DAYS")
    lag_s = F.unix_micros(F.col("resolution_date").cast("timestamp")) - F.unix_micros(F.col("last_start").cast("timestamp"))
    return j.where(late).select("dw", "coupon", "last_start", "resolution_date",
                                F.floor(lag_s / F.lit(86400 * 1000000)).cast("int").alias("lag_days"))


def coupon_late_resolution(spark: SparkSession, base: str, days: int = 15) -> DataFrame:
    return late_resolution(Lake(spark, base), days)


def open_exposure(lake: Lake, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open coupons per fixture as of a date: count, stake and potential payout (each coupon once)."""
    day = F.lit(as_date(as_of)).cast("timestamp_ntz")
    cp = lake.coupons.where(F.col("created_date") < day).select("dw", F.col("id").alias("coupon")).distinct()
    co = (lake.combinations.where((F.col("status") == OPEN)
                                  & (F.col("resolution_date").isNull() | (F.col("resolution_date") >= day)))
          .select("dw", "coupon", "stake", "odds").distinct())
    per_coupon = cp.join(co, ["dw", "coupon"]).select(
        "dw", "coupon", "stake", F.round(F.col("stake") * F.col("odds"), 2).alias("payout"))
    legs = lake.coupon_rows.select("dw", "coupon", "event").distinct()
    ev = lake.sport_events.select("dw", F.col("id").alias("event"), "competition", "start_date").distinct()
    j = legs.join(per_coupon, ["dw", "coupon"]).join(ev, ["dw", "event"])
    return j.groupBy("dw", F.col("event").alias("event_id"), "competition", "start_date").agg(
        F.count_distinct("coupon").alias("open_coupons"), dsum(F.col("stake")).alias("stake"),
        dsum(F.col("payout")).alias("payout"))


def open_bets_exposure(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return open_exposure(Lake(spark, base), as_of)


def competition_stakes(lake: Lake) -> DataFrame:
    """Legs, coupons, stake (each coupon once per competition) and live legs per competition-month."""
    legs = lake.coupon_rows.select("dw", "id", "coupon", "event", "live_betting").distinct()
    ev = lake.sport_events.select("dw", F.col("id").alias("event"), "competition").distinct()
    cp = lake.coupons.select("dw", F.col("id").alias("coupon"), "created_date").distinct()
    co = lake.combinations.select("dw", "coupon", "stake").distinct()
    j = legs.join(ev, ["dw", "event"]).join(cp, ["dw", "coupon"]).join(co, ["dw", "coupon"], "left")
    g = ["dw", "competition", "mes"]
    per_coupon = j.groupBy("dw", "competition", month_key("created_date").alias("mes"), "coupon").agg(
        F.count(F.lit(1)).alias("legs"), csum(F.col("live_betting") == 1).alias("live_legs"),
        F.max("stake").alias("stake"))
    return per_coupon.groupBy(*g).agg(
        F.sum("legs").cast("bigint").alias("legs"), F.count(F.lit(1)).alias("coupons"),
        dsum(F.col("stake")).alias("stake"), F.sum("live_legs").cast("bigint").alias("live_legs"))


def competition_exposure(spark: SparkSession, base: str) -> DataFrame:
    return competition_stakes(Lake(spark, base))


def cashout_rate(lake: Lake) -> DataFrame:
    """Share of settled coupons cashed out, per replica and month of resolution."""
    co = (lake.combinations.distinct()
          .where(F.col("status").isin(*SETTLED) & F.col("resolution_date").isNotNull()))
    out = co.groupBy("dw", month_key("resolution_date").alias("mes")).agg(
        F.count(F.lit(1)).alias("settled"), csum(F.col("status") == CASHED_OUT).alias("cashed_out"),
        dsum(F.col("stake"), F.col("status") == CASHED_OUT).alias("cashout_stake"))
    return out.withColumn("rate", (F.col("cashed_out") / F.col("settled")).cast("double"))


def cashout_rate_monthly(spark: SparkSession, base: str) -> DataFrame:
    return cashout_rate(Lake(spark, base))


def player_mismatch(lake: Lake) -> DataFrame:
    """Stake/prize operations booked to another player than the coupon they reference."""
    ops = (lake.wallet_operations.distinct()
           .where(F.col("type").isin(3, 4) & F.col("event_reference").isNotNull()))
    cp = lake.coupons.select("dw", F.col("id").alias("event_reference"), F.col("player").alias("coupon_player")).distinct()
    j = ops.join(cp, ["dw", "event_reference"])
    return j.where(F.col("player") != F.col("coupon_player")).select(
        "dw", F.col("id").alias("operation_id"), "type", F.col("event_reference").alias("coupon_id"),
        F.col("player").alias("operation_player"), "coupon_player")


def wager_player_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return player_mismatch(Lake(spark, base))
