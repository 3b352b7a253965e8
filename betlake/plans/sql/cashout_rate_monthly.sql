-- Share of settled coupons cashed out per replica and month of resolution.
SELECT dw, strftime(resolution_date, '%Y-%m') AS mes, count(*) AS settled, count(*) FILTER (WHERE status = 6) AS cashed_out,
       coalesce(sum(CASE WHEN status = 6 THEN stake END), 0) AS cashout_stake,
       CAST(count(*) FILTER (WHERE status = 6) AS DOUBLE) / count(*) AS rate
FROM (SELECT DISTINCT * FROM combinations) WHERE status IN (4, 5, 6) AND resolution_date IS NOT NULL
GROUP BY ALL
