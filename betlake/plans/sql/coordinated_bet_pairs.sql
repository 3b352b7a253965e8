-- Pairs of players who bet on five fixtures or more within ten minutes of each other.
WITH b AS (SELECT DISTINCT r.dw, c.player, r.event, c.created_date AS t
           FROM coupon_rows r JOIN coupons c ON c.dw = r.dw AND c.id = r.coupon),
n AS (SELECT dw, player, count(DISTINCT event) AS n FROM b GROUP BY ALL),
m AS (SELECT x.dw, x.player AS player_a, y.player AS player_b, count(DISTINCT x.event) AS events
      FROM b x JOIN b y ON x.dw = y.dw AND x.event = y.event AND x.player < y.player
                       AND y.t BETWEEN x.t - INTERVAL 10 MINUTE AND x.t + INTERVAL 10 MINUTE
      GROUP BY ALL HAVING count(DISTINCT x.event) >= 5)
SELECT m.dw, player_a, player_b, events, events / least(a.n, z.n) AS overlap
FROM m JOIN n a ON a.dw = m.dw AND a.player = player_a JOIN n z ON z.dw = m.dw AND z.player = player_b
