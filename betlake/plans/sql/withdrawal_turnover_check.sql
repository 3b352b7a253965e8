-- Approved withdrawals with deposits and cash wagers since the player's previous one.
WITH c AS (SELECT DISTINCT * FROM cash_transactions WHERE transaction_status_id = 2 AND transaction_approval_date IS NOT NULL),
w AS (SELECT *, lag(transaction_approval_date) OVER (PARTITION BY partner_player_id
                 ORDER BY transaction_approval_date, partner_transaction_id) AS since
      FROM c WHERE transaction_type_id = 2),
m AS (SELECT partner_player_id, transaction_approval_date AS t, transaction_amount AS deposited, 0 AS wagered
      FROM c WHERE transaction_type_id = 1
      UNION ALL
      SELECT partner_player_id, fecha_operacion, 0, -movement_amount
      FROM (SELECT DISTINCT * FROM ledger) WHERE operation_type_id = 4 AND balance_type_id = 1),
s AS (SELECT w.partner_transaction_id, sum(m.deposited) AS deposited, sum(m.wagered) AS wagered
      FROM w JOIN m ON m.partner_player_id = w.partner_player_id AND t <= transaction_approval_date AND (since IS NULL OR t > since)
      GROUP BY 1)
SELECT partner_transaction_id, partner_player_id, partner_id, transaction_approval_date, transaction_amount AS withdrawn,
       coalesce(deposited, 0) AS deposited, coalesce(wagered, 0) AS wagered,
       CASE WHEN deposited <> 0 THEN wagered::DOUBLE / deposited::DOUBLE END AS turnover,
       coalesce(deposited > 0 AND wagered < deposited, false) AS flagged
FROM w LEFT JOIN s USING (partner_transaction_id)
