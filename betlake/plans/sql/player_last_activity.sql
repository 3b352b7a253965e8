-- Last wager, approved deposit, withdrawal and login per player key; a key without one of them has a null there.
WITH a AS (SELECT partner_player_id, max(fecha_operacion) FILTER (WHERE operation_type_id = 4) AS t FROM ledger GROUP BY 1),
d AS (SELECT partner_player_id,
             max(transaction_approval_date) FILTER (WHERE transaction_type_id = 1 AND transaction_status_id = 2) AS t,
             max(transaction_sent_date) FILTER (WHERE transaction_type_id = 2) AS r
      FROM cash_transactions GROUP BY 1),
c AS (SELECT CAST(p.partner AS VARCHAR) || CAST(p.id AS VARCHAR) AS partner_player_id, max(l.created_date) AS t
      FROM login_ips l JOIN (SELECT DISTINCT dw, id, partner FROM punters) p ON p.dw = l.dw AND p.id = l.player GROUP BY 1),
k AS (SELECT partner_player_id FROM a UNION SELECT partner_player_id FROM d UNION SELECT partner_player_id FROM c)
SELECT k.partner_player_id, a.t AS fecha_ultima_apuesta, d.t AS fecha_ultimo_deposito, d.r AS fecha_ultimo_retiro,
       c.t AS fecha_ultima_conexion
FROM k LEFT JOIN a ON a.partner_player_id IS NOT DISTINCT FROM k.partner_player_id
LEFT JOIN d ON d.partner_player_id IS NOT DISTINCT FROM k.partner_player_id
LEFT JOIN c ON c.partner_player_id IS NOT DISTINCT FROM k.partner_player_id
