-- Stake/prize operations booked to another player than their coupon.
SELECT o.dw, o.id AS operation_id, o.type, o.event_reference AS coupon_id, o.player AS operation_player, c.player AS coupon_player
FROM (SELECT DISTINCT * FROM wallet_operations) o JOIN (SELECT DISTINCT dw, id, player FROM coupons) c
  ON c.dw = o.dw AND c.id = o.event_reference
WHERE o.type IN (3, 4) AND o.player <> c.player
