-- Legs, coupons, stake and live legs per competition and month.
WITH j AS (
  SELECT l.dw, l.id, l.coupon, l.live_betting, e.competition, strftime(c.created_date, '%Y-%m') AS mes
  FROM (SELECT DISTINCT dw, id, coupon, event, live_betting FROM coupon_rows) l
  JOIN (SELECT DISTINCT dw, id, competition FROM sport_events) e ON e.dw = l.dw AND e.id = l.event
  JOIN (SELECT DISTINCT dw, id, created_date FROM coupons) c ON c.dw = l.dw AND c.id = l.coupon),
legs AS (SELECT dw, competition, mes, count(*) AS legs, count(DISTINCT coupon) AS coupons,
                count(*) FILTER (WHERE live_betting = 1) AS live_legs FROM j GROUP BY ALL),
st AS (SELECT dw, competition, mes, coalesce(sum(co.stake), 0) AS stake
       FROM (SELECT DISTINCT dw, competition, mes, coupon FROM j) k
       LEFT JOIN (SELECT DISTINCT dw, coupon, stake FROM combinations) co USING (dw, coupon) GROUP BY ALL)
SELECT dw, competition, mes, legs, coupons, stake, live_legs FROM legs JOIN st USING (dw, competition, mes)
