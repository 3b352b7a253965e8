-- Risk case 2: non-denied coupons at combined odds in [1.00, 1.07] per month.
SELECT CAST(p.partner AS VARCHAR) || CAST(p.id AS VARCHAR) AS partner_player_id, strftime(c.created_date, '%Y-%m') AS mes,
       count(DISTINCT (c.dw, c.id)) AS cant_ApCuotaBaja, 5 AS Res2
FROM coupons c JOIN combinations co ON co.dw = c.dw AND co.coupon = c.id AND co.status <> 2
  AND co.odds BETWEEN 1.0000 AND 1.0700
JOIN punters p ON p.dw = c.dw AND p.id = c.player AND p.type = 3 AND p.status <> 1
GROUP BY 1, 2
