-- Coupons and stake per tenant, month and normalised channel.
SELECT p.partner AS partner_id, strftime(c.created_date, '%Y-%m') AS mes,
       CASE WHEN upper(c.channel) LIKE '%MOBILE%' THEN 'MOBILE' WHEN upper(c.channel) LIKE '%WEB%' THEN 'WEB' ELSE 'revisar' END AS channel,
       count(*) AS coupons, sum(co.stake) AS stake
FROM (SELECT DISTINCT dw, id, player, created_date, channel FROM coupons) c
JOIN (SELECT DISTINCT dw, coupon, stake FROM combinations) co ON co.dw = c.dw AND co.coupon = c.id
JOIN (SELECT DISTINCT dw, id, partner FROM punters) p ON p.dw = c.dw AND p.id = c.player
GROUP BY ALL
