"""Calendar dimension in Spanish, with fiscal periods starting in November.

The date range covers whole years from the first to the last activity date found in the wallet
tables, so the calendar always spans the data it is joined to. Names come from fixed lookup
arrays indexed by month or weekday: no Python function runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betlake.sources.lake import Lake

# Spanish month names, January to December.
MONTHS_ES = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto", "Septiembre",
             "Octubre", "Noviembre", "Diciembre"]
# Spanish three-letter month abbreviations, January to December.
MONTHS_SHORT_ES = ["Ene", "Feb", "Mar", "Abr", "May", "Jun", "Jul", "Ago", "Sep", "Oct", "Nov", "Dic"]
# Spanish weekday names, Sunday to Saturday (Spark's dayofweek 1..7).
DAYS_ES = ["Domingo", "Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado"]
FISCAL_START_MONTH = 11

CALENDAR_COLUMNS = [
    "Fecha", "Dia", "Anio", "Mes", "Nombre_del_mes", "Dia_de_la_Semana", "Dias_del_mes", "Inicio_del_mes",
    "Fin_del_mes", "Anio_fiscal", "Periodo_fiscal", "Periodo_semanal", "Trimestre_calendario",
    "Cuatrimestre_calendario", "Semestre_calendario", "Trimestre_fiscal", "Cuatrimestre_fiscal", "Semestre_fiscal",
    "Semana_del_mes", "Semana_del_anio", "Nombre_del_dia", "id_fecha", "Anio-Mes", "Mes_corto_y_Anio",
    "Desde-Hasta_Semana", "id_fecha_numerico", "Ini_Semana", "Quincena", "Decena"]


def _pick(names: list[str], index) -> F.Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), index)


def calendar_from_bounds(bounds: DataFrame) -> DataFrame:
    """One row per day from Jan 1 of ``lo``'s year to Dec 31 of ``hi``'s year (``bounds``: one row)."""
    start = F.make_date(F.year("lo"), F.lit(1), F.lit(1))
    end = F.make_date(F.year("hi"), F.lit(12), F.lit(31))
    d = bounds.select(F.explode(F.sequence(start, end)).alias("Fecha"))
    m, day, dow = F.month("Fecha"), F.dayofmonth("Fecha"), F.dayofweek("Fecha")
    fiscal_p = F.when(m >= FISCAL_START_MONTH, m - (FISCAL_START_MONTH - 1)).otherwise(m + (13 - FISCAL_START_MONTH))
    monday = F.date_sub(F.col("Fecha"), (dow + 5) % 7)
    first_dow = F.dayofweek(F.trunc("Fecha", "month"))
    id_fecha = (F.year("Fecha") * 10000 + m * 100 + day).cast("int")
    return d.select(
        "Fecha", day.alias("Dia"), F.year("Fecha").alias("Anio"), m.alias("Mes"),
        _pick(MONTHS_ES, m).alias("Nombre_del_mes"), dow.alias("Dia_de_la_Semana"),
        F.dayofmonth(F.last_day("Fecha")).alias("Dias_del_mes"), F.trunc("Fecha", "month").alias("Inicio_del_mes"),
        F.last_day("Fecha").alias("Fin_del_mes"),
        F.when(m >= FISCAL_START_MONTH, F.year("Fecha") + 1).otherwise(F.year("Fecha")).alias("Anio_fiscal"),
        fiscal_p.alias("Periodo_fiscal"),
        F.when(dow.between(2, 5), "LaJ").otherwise("VaD").alias("Periodo_semanal"),
        F.quarter("Fecha").alias("Trimestre_calendario"),
        (F.floor((m - 1) / 4) + 1).cast("int").alias("Cuatrimestre_calendario"),
        (F.floor((m - 1) / 6) + 1).cast("int").alias("Semestre_calendario"),
        (F.floor((fiscal_p - 1) / 3) + 1).cast("int").alias("Trimestre_fiscal"),
        (F.floor((fiscal_p - 1) / 4) + 1).cast("int").alias("Cuatrimestre_fiscal"),
        (F.floor((fiscal_p - 1) / 6) + 1).cast("int").alias("Semestre_fiscal"),
        (F.floor((day + first_dow - 2) / 7) + 1).cast("int").alias("Semana_del_mes"),
        F.weekofyear("Fecha").alias("Semana_del_anio"), _pick(DAYS_ES, dow).alias("Nombre_del_dia"),
        id_fecha.alias("id_fecha"), (F.year("Fecha") * 100 + m).cast("int").alias("Anio-Mes"),
        F.concat(_pick(MONTHS_SHORT_ES, m), F.lit("-"), F.year("Fecha").cast("string")).alias("Mes_corto_y_Anio"),
        F.concat(monday.cast("string"), F.lit(" al "), F.date_add(monday, 6).cast("string")).alias("Desde-Hasta_Semana"),
        id_fecha.alias("id_fecha_numerico"), monday.alias("Ini_Semana"),
        F.when(day <= 15, "1ra Quincena").otherwise("2da Quincena").alias("Quincena"),
        F.when(day <= 10, "1ra Decena").when(day <= 20, "2da Decena").otherwise("3ra Decena").alias("Decena"))


def activity_bounds(lake: Lake) -> DataFrame:
    """First and last activity date over the ledger and cash tables (one row)."""
    led = lake.ledger.agg(F.min("fecha_operacion").alias("lo"), F.max("fecha_operacion").alias("hi"))
    cash = lake.cash_transactions.agg(F.min("fecha").alias("lo"), F.max("fecha").alias("hi"))
    both = led.select(F.to_date("lo").alias("lo"), F.to_date("hi").alias("hi")).unionByName(cash)
    return both.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def calendar(spark: SparkSession, base: str) -> DataFrame:
    return calendar_from_bounds(activity_bounds(Lake(spark, base)))
