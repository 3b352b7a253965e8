-- Combined/system coupons whose size differs from their legs, and coupons without legs.
WITH co AS (SELECT DISTINCT dw, coupon, size FROM combinations),
l AS (SELECT dw, coupon, count(DISTINCT id) AS legs FROM coupon_rows GROUP BY 1, 2)
SELECT co.dw, co.coupon, co.size, coalesce(l.legs, 0) AS legs
FROM co LEFT JOIN l USING (dw, coupon)
WHERE (co.size > 1 AND co.size <> coalesce(l.legs, 0)) OR coalesce(l.legs, 0) = 0
