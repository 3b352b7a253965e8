-- Legs whose recorded live flag disagrees with the one derived from times.
WITH l AS (SELECT DISTINCT dw, id, coupon, event, live_betting FROM coupon_rows),
d AS (SELECT l.dw, l.id AS row_id, l.live_betting,
             CASE WHEN e.start_date IS NULL OR c.created_date IS NULL THEN NULL
                  WHEN date_trunc('second', c.created_date) >= date_trunc('second', e.start_date) THEN 1 ELSE 0 END AS derived_live
      FROM l LEFT JOIN (SELECT DISTINCT dw, id, created_date FROM coupons) c ON c.dw = l.dw AND c.id = l.coupon
      LEFT JOIN (SELECT DISTINCT dw, id, start_date FROM sport_events) e ON e.dw = l.dw AND e.id = l.event)
SELECT * FROM d WHERE derived_live IS NULL OR derived_live <> live_betting
