-- Row counts, verbatim repeats and orphan rows per legacy table, replica and check.
WITH spine AS (
  SELECT t.table_name, t."check", d.dw FROM (VALUES
    ('punters', 'rows'), ('sport_events', 'rows'), ('coupons', 'rows'), ('combinations', 'rows'), ('coupon_rows', 'rows'),
    ('wallet_operations', 'rows'), ('wallet_movements', 'rows'), ('login_ips', 'rows'),
    ('punters', 'repeated'), ('sport_events', 'repeated'), ('coupons', 'repeated'), ('combinations', 'repeated'),
    ('coupon_rows', 'repeated'), ('wallet_operations', 'repeated'), ('wallet_movements', 'repeated'), ('login_ips', 'repeated'),
    ('coupons', 'orphan_player'), ('combinations', 'orphan_coupon'), ('coupon_rows', 'orphan_coupon'),
    ('coupon_rows', 'orphan_event'), ('wallet_movements', 'orphan_operation'), ('login_ips', 'orphan_player')) t(table_name, "check"),
    (VALUES (0), (1), (2), (3)) d(dw)),
counts AS (
  SELECT 'punters' AS table_name, dw, count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM punters) x WHERE x.dw = p.dw) AS nd FROM punters p GROUP BY dw
  UNION ALL SELECT 'sport_events', dw, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM sport_events) x WHERE x.dw = p.dw) FROM sport_events p GROUP BY dw
  UNION ALL SELECT 'coupons', dw, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM coupons) x WHERE x.dw = p.dw) FROM coupons p GROUP BY dw
  UNION ALL SELECT 'combinations', dw, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM combinations) x WHERE x.dw = p.dw) FROM combinations p GROUP BY dw
  UNION ALL SELECT 'coupon_rows', dw, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM coupon_rows) x WHERE x.dw = p.dw) FROM coupon_rows p GROUP BY dw
  UNION ALL SELECT 'wallet_operations', dw, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM wallet_operations) x WHERE x.dw = p.dw) FROM wallet_operations p GROUP BY dw
  UNION ALL SELECT 'wallet_movements', dw, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM wallet_movements) x WHERE x.dw = p.dw) FROM wallet_movements p GROUP BY dw
  UNION ALL SELECT 'login_ips', dw, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM login_ips) x WHERE x.dw = p.dw) FROM login_ips p GROUP BY dw),
found AS (
  SELECT table_name, dw, 'rows' AS "check", n FROM counts
  UNION ALL SELECT table_name, dw, 'repeated', n - nd FROM counts
  UNION ALL SELECT 'coupons', dw, 'orphan_player', count(*) FROM (SELECT DISTINCT * FROM coupons) c
    WHERE NOT EXISTS (SELECT 1 FROM punters p WHERE p.dw = c.dw AND p.id = c.player) GROUP BY dw
  UNION ALL SELECT 'combinations', dw, 'orphan_coupon', count(*) FROM (SELECT DISTINCT * FROM combinations) c
    WHERE NOT EXISTS (SELECT 1 FROM coupons p WHERE p.dw = c.dw AND p.id = c.coupon) GROUP BY dw
  UNION ALL SELECT 'coupon_rows', dw, 'orphan_coupon', count(*) FROM (SELECT DISTINCT * FROM coupon_rows) c
    WHERE NOT EXISTS (SELECT 1 FROM coupons p WHERE p.dw = c.dw AND p.id = c.coupon) GROUP BY dw
  UNION ALL SELECT 'coupon_rows', dw, 'orphan_event', count(*) FROM (SELECT DISTINCT * FROM coupon_rows) c
    WHERE NOT EXISTS (SELECT 1 FROM sport_events p WHERE p.dw = c.dw AND p.id = c.event) GROUP BY dw
  UNION ALL SELECT 'wallet_movements', dw, 'orphan_operation', count(*) FROM (SELECT DISTINCT * FROM wallet_movements) c
    WHERE NOT EXISTS (SELECT 1 FROM wallet_operations p WHERE p.dw = c.dw AND p.id = c.operation) GROUP BY dw
  UNION ALL SELECT 'login_ips', dw, 'orphan_player', count(*) FROM (SELECT DISTINCT * FROM login_ips) c
    WHERE NOT EXISTS (SELECT 1 FROM punters p WHERE p.dw = c.dw AND p.id = c.player) GROUP BY dw)
SELECT s.table_name, s.dw, s."check", coalesce(f.n, 0) AS n
FROM spine s LEFT JOIN found f ON f.table_name = s.table_name AND f.dw = s.dw AND f."check" = s."check"
