-- Risk case 1: cashed-out coupons of ordinary players per month.
SELECT CAST(p.partner AS VARCHAR) || CAST(p.id AS VARCHAR) AS partner_player_id,
       strftime(coalesce(co.resolution_date, c.created_date), '%Y-%m') AS mes,
       count(DISTINCT (c.dw, c.id)) AS cant_CashOut, 5 AS Res1
FROM coupons c JOIN combinations co ON co.dw = c.dw AND co.coupon = c.id AND co.status = 6
JOIN punters p ON p.dw = c.dw AND p.id = c.player AND p.type = 3 AND p.status <> 1
GROUP BY 1, 2
