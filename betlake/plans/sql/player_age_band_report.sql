-- Players per tenant and age band at as_of = 2025-07-01.
WITH p AS (SELECT DISTINCT * FROM punters WHERE type = 3 AND status <> 1),
b AS (SELECT partner, CAST(floor(date_diff('day', birth_date, DATE '2025-07-01') / 365.25) AS INTEGER) AS edad FROM p)
SELECT partner AS partner_id,
       CASE WHEN edad BETWEEN 18 AND 22 THEN '18 a 22' WHEN edad BETWEEN 23 AND 32 THEN '23 a 32'
            WHEN edad BETWEEN 33 AND 42 THEN '33 a 42' WHEN edad BETWEEN 43 AND 52 THEN '43 a 52'
            WHEN edad BETWEEN 53 AND 57 THEN '53 a 57' WHEN edad BETWEEN 58 AND 67 THEN '58 a 67'
            WHEN edad >= 68 THEN '68 o más' ELSE 'No Aplica' END AS rango_edad,
       count(*) AS players
FROM b GROUP BY ALL
