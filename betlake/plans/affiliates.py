"""Affiliate enrichment of the player base: who brought each player, and whether they were new.

Affiliates and influencers live in a traffic-source table with one row per tenant, affiliate and
traffic source. Its columns:

    partner_id bigint, affiliate_id bigint, source_id bigint, nombre_affiliate string,
    nombre_source string, tipo_afiliador string, tipo_tabla string ('Afiliador' for contracted
    affiliates, other kinds such as 'Influencer'), fecha_contrato date, activo int (1 = active)

An account links to an active row through the tenant-affiliate-source key built from its own
affiliate and source ids (none when either is missing). For a contracted affiliate the account
counts as 'Nuevo' when it registered on or after the contract date and 'Fidelizado' when it was
already a player before; other kinds, and rows without a contract date, give no flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betlake.functions.keys import tenant_key
from betlake.operators.rows import one_row_per_key
from betlake.plans.players import ordinary_punters
from betlake.sources.lake import Lake

CONTRACTED = "Afiliador"

AFFILIATE_COLUMNS = ["partner_id", "affiliate_id", "source_id", "nombre_affiliate", "nombre_source",
                     "tipo_afiliador", "tipo_tabla", "fecha_contrato", "activo"]


def _col(c) -> F.Column:
    return F.col(c) if isinstance(c, str) else c


def affiliate_id_key(partner, affiliate) -> F.Column:
    """Tenant code followed by the affiliate id padded to five digits, as an int."""
    p, a = _col(partner), _col(affiliate)
    return F.when(a.isNotNull(), F.format_string("%d%05d", p, a).try_cast("int"))


def affiliate_source_key(partner, affiliate, source) -> F.Column:
    """Tenant code, affiliate id padded to five digits and source id padded to eight, as a bigint.

    Null when the affiliate or the source is missing.
    """
    p, a, s = _col(partner), _col(affiliate), _col(source)
    return F.when(a.isNotNull() & s.isNotNull(), F.format_string("%d%05d%08d", p, a, s).try_cast("bigint"))


def active_affiliates(affiliates: DataFrame) -> DataFrame:
    """Active rows reduced to one per tenant-affiliate-source key; the latest contract wins.

    Reducing first keeps the player join from multiplying accounts when the table repeats a key.
    """
    a = affiliates.where(F.col("activo") == 1).select(
        affiliate_source_key("partner_id", "affiliate_id", "source_id").alias("partner_affiliate_source_id"),
        *AFFILIATE_COLUMNS)
    a = a.where(F.col("partner_affiliate_source_id").isNotNull())
    pick = F.max_by(F.struct(*AFFILIATE_COLUMNS),
                    F.struct("fecha_contrato", "nombre_affiliate", "nombre_source", "tipo_tabla", "tipo_afiliador"))
    return (a.groupBy("partner_affiliate_source_id").agg(pick.alias("_a"))
            .select("partner_affiliate_source_id", "_a.*"))


def enrich(punters: DataFrame, affiliates: DataFrame) -> DataFrame:
    """One row per player account with its affiliate key, names and new-versus-loyal flag.

    Accounts without a key skip the join altogether (null keys would all land in one shuffle
    partition). Adaptive execution broadcasts the reduced affiliate table if it is small, and else
    splits a hot affiliate key.
    """
    own = ordinary_punters(punters).select("dw", "id", "partner", "created_date", "affiliate", "source")
    p = one_row_per_key(own, ["dw", "id"]).select(
        tenant_key("partner", "id").alias("partner_player_id"), F.col("partner").alias("partner_id"), "dw",
        F.col("id").alias("player_id"), F.col("created_date").alias("fecha_registro"),
        F.coalesce(F.col("source"), F.lit(0)).cast("bigint").alias("player_source_id"),
        affiliate_id_key("partner", "affiliate").alias("partner_affiliate_id"),
        affiliate_source_key("partner", "affiliate", "source").alias("partner_affiliate_source_id"))
    a = active_affiliates(affiliates).select(
        "partner_affiliate_source_id", "nombre_affiliate", "nombre_source", "tipo_afiliador", "tipo_tabla",
        "fecha_contrato", F.lit(True).alias("_linked"))
    keyed = p.where(F.col("partner_affiliate_source_id").isNotNull()).join(a, "partner_affiliate_source_id", "left")
    unkeyed = p.where(F.col("partner_affiliate_source_id").isNull())
    m = keyed.unionByName(unkeyed, allowMissingColumns=True)
    linked = F.coalesce(F.col("_linked"), F.lit(False))
    contracted = linked & (F.lower(F.trim("tipo_tabla")) == CONTRACTED.lower()) & F.col("fecha_contrato").isNotNull()
    return m.select(
        "partner_player_id", "partner_id", "dw", "player_id", "fecha_registro", "player_source_id",
        "partner_affiliate_id", "partner_affiliate_source_id",
        F.when(contracted, F.when(F.col("fecha_registro") >= F.col("fecha_contrato"), "Nuevo")
               .otherwise("Fidelizado")).alias("control_afiliador"),
        F.when(linked, "Es Afiliado").alias("es_afiliado"),
        F.col("nombre_affiliate").alias("afiliador"), F.col("nombre_source").alias("source"),
        "tipo_afiliador")


def player_affiliates(spark: SparkSession, base: str, affiliates: DataFrame) -> DataFrame:
    """The enrichment for the accounts under ``base`` and an affiliate table the caller reads."""
    return enrich(Lake(spark, base).punters, affiliates)
