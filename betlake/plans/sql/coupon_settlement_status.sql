-- Settlement state per coupon at as_of = 2025-07-01.
WITH c AS (SELECT DISTINCT dw, id FROM coupons),
r AS (SELECT dw, coupon, max(resolution_date) AS resolution_date FROM combinations GROUP BY 1, 2),
s AS (SELECT l.dw, l.coupon, max(e.start_date) AS last_start
      FROM coupon_rows l JOIN sport_events e ON e.dw = l.dw AND e.id = l.event GROUP BY 1, 2)
SELECT c.dw, c.id AS coupon_id, r.resolution_date, s.last_start,
       CASE WHEN CAST(r.resolution_date AS DATE) < DATE '2025-07-01' THEN 'Resuelta'
            WHEN CAST(r.resolution_date AS DATE) = DATE '2025-07-01' OR CAST(s.last_start AS DATE) >= DATE '2025-07-01' THEN 'Pendiente'
            ELSE 'No Saldada' END AS resolucion
FROM c LEFT JOIN r ON r.dw = c.dw AND r.coupon = c.id LEFT JOIN s ON s.dw = c.dw AND s.coupon = c.id
