"""Calendar rows against a day-by-day Python computation."""

import datetime as dt

from betlake.plans.calendar import DAYS_ES, MONTHS_ES, MONTHS_SHORT_ES, calendar_from_bounds


def expected_row(d):
    m = d.month
    fp = m - 10 if m >= 11 else m + 2
    monday = d - dt.timedelta(days=d.weekday())
    first = d.replace(day=1)
    spark_dow = (d.isoweekday() % 7) + 1
    first_dow = (first.isoweekday() % 7) + 1
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    return {
        "Dia": d.day, "Anio": d.year, "Mes": m, "Nombre_del_mes": MONTHS_ES[m - 1], "Dia_de_la_Semana": spark_dow,
        "Dias_del_mes": (nxt - first).days, "Inicio_del_mes": first, "Fin_del_mes": nxt - dt.timedelta(days=1),
        "Anio_fiscal": d.year + 1 if m >= 11 else d.year, "Periodo_fiscal": fp,
        "Periodo_semanal": "LaJ" if d.weekday() <= 3 else "VaD", "Trimestre_calendario": (m - 1) // 3 + 1,
        "Cuatrimestre_calendario": (m - 1) // 4 + 1, "Semestre_calendario": (m - 1) // 6 + 1,
        "Trimestre_fiscal": (fp - 1) // 3 + 1, "Cuatrimestre_fiscal": (fp - 1) // 4 + 1, "Semestre_fiscal": (fp - 1) // 6 + 1,
        "Semana_del_mes": (d.day + first_dow - 2) // 7 + 1, "Semana_del_anio": d.isocalendar()[1],
        "Nombre_del_dia": DAYS_ES[spark_dow - 1], "id_fecha": int(d.strftime("%Y%m%d")), "Anio-Mes": d.year * 100 + m,
        "Mes_corto_y_Anio": f"{MONTHS_SHORT_ES[m - 1]}-{d.year}",
        "Desde-Hasta_Semana": f"{monday.isoformat()} al {(monday + dt.timedelta(days=6)).isoformat()}",
        "Ini_Semana": monday, "Quincena": "1ra Quincena" if d.day <= 15 else "2da Quincena",
        "Decena": "1ra Decena" if d.day <= 10 else ("2da Decena" if d.day <= 20 else "3ra Decena"),
    }


def test_calendar_matches_python(spark):
    bounds = spark.createDataFrame([(dt.date(2023, 3, 5), dt.date(2024, 2, 1))], "lo date, hi date")
    rows = calendar_from_bounds(bounds).collect()
    assert len(rows) == 365 + 366
    assert rows[0].Fecha == dt.date(2023, 1, 1) and rows[-1].Fecha == dt.date(2024, 12, 31)
    for r in rows:
        want = expected_row(r.Fecha)
        got = {k: r[k] for k in want}
        assert got == want, r.Fecha
