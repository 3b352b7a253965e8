-- Accounts with activity on a day after their person excluded themselves.
WITH a AS (SELECT DISTINCT dw, id, partner::VARCHAR || id::VARCHAR AS ppid, exclusion_date,
                  nullif(regexp_replace(national_id, '[.\s-]', '', 'g'), '') AS nid FROM punters),
p AS (SELECT *, min(exclusion_date) OVER (PARTITION BY coalesce('n' || nid, 'a' || dw || '-' || id)) AS excluded_on FROM a),
act AS (
  SELECT p.dw, p.id, 'w' AS kind, -movement_amount AS amount, fecha_operacion AS t
  FROM (SELECT DISTINCT * FROM ledger WHERE operation_type_id = 4) l JOIN p ON p.ppid = l.partner_player_id
  UNION ALL
  SELECT p.dw, p.id, 'd', transaction_amount, transaction_approval_date
  FROM (SELECT DISTINCT * FROM cash_transactions WHERE transaction_type_id = 1 AND transaction_status_id = 2) c
  JOIN p ON p.ppid = c.partner_player_id
  UNION ALL
  SELECT p.dw, p.id, 'l', NULL, created_date
  FROM (SELECT DISTINCT * FROM login_ips) i JOIN p ON p.dw = i.dw AND p.id = i.player)
SELECT p.dw, p.id AS player_id, p.ppid AS partner_player_id, excluded_on, exclusion_date IS NOT NULL AS own_exclusion,
       count(*) FILTER (kind = 'w') AS wagers, coalesce(sum(amount) FILTER (kind = 'w'), 0) AS staked,
       count(*) FILTER (kind = 'd') AS deposits, coalesce(sum(amount) FILTER (kind = 'd'), 0) AS deposited,
       count(*) FILTER (kind = 'l') AS logins, max(t) AS last_activity
FROM p JOIN act ON act.dw = p.dw AND act.id = p.id AND t::DATE > excluded_on
GROUP BY ALL
