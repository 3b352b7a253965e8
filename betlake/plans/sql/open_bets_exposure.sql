-- Open coupons per fixture at as_of = 2025-07-01.
WITH oc AS (
  SELECT DISTINCT c.dw, c.id AS coupon, co.stake, round(co.stake * co.odds, 2) AS payout
  FROM coupons c JOIN combinations co ON co.dw = c.dw AND co.coupon = c.id
  WHERE c.created_date < TIMESTAMP '2025-07-01 00:00:00' AND co.status = 3
    AND (co.resolution_date IS NULL OR co.resolution_date >= TIMESTAMP '2025-07-01 00:00:00')),
le AS (SELECT DISTINCT dw, coupon, event FROM coupon_rows)
SELECT e.dw, e.id AS event_id, e.competition, e.start_date, count(DISTINCT oc.coupon) AS open_coupons,
       sum(oc.stake) AS stake, sum(oc.payout) AS payout
FROM le JOIN oc USING (dw, coupon) JOIN (SELECT DISTINCT dw, id, competition, start_date FROM sport_events) e
  ON e.dw = le.dw AND e.id = le.event
GROUP BY ALL
