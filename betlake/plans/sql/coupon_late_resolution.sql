-- Coupons resolved more than 15 days after their last fixture start.
WITH r AS (SELECT dw, coupon, max(resolution_date) AS resolution_date FROM combinations WHERE resolution_date IS NOT NULL GROUP BY 1, 2),
s AS (SELECT l.dw, l.coupon, max(e.start_date) AS last_start
      FROM coupon_rows l JOIN sport_events e ON e.dw = l.dw AND e.id = l.event GROUP BY 1, 2)
SELECT r.dw, r.coupon, s.last_start, r.resolution_date,
       CAST(floor(epoch_us(r.resolution_date - s.last_start) / 86400000000) AS INTEGER) AS lag_days
FROM r JOIN s USING (dw, coupon)
WHERE r.resolution_date > s.last_start + INTERVAL 15 DAY
