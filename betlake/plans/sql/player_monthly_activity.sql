-- Player-month activity from deduplicated ledger and approved cash rows.
WITH l AS (SELECT DISTINCT * FROM ledger), c AS (SELECT DISTINCT * FROM cash_transactions WHERE transaction_status_id = 2),
lm AS (
  SELECT partner_player_id, strftime(fecha_operacion, '%Y-%m') AS mes, min(partner_id) AS lp,
         count(*) FILTER (WHERE operation_type_id = 4) AS wagers,
         coalesce(sum(CASE WHEN operation_type_id = 4 THEN -movement_amount END), 0) AS stakes,
         coalesce(sum(CASE WHEN operation_type_id = 4 AND balance_type_id = 8 THEN -movement_amount END), 0) AS stakes_bonus,
         coalesce(sum(CASE WHEN operation_type_id = 3 THEN movement_amount END), 0) AS prizes,
         coalesce(sum(CASE WHEN operation_type_id = 5 THEN movement_amount END), 0) AS conversions
  FROM l GROUP BY ALL),
cm AS (
  SELECT partner_player_id, strftime(fecha, '%Y-%m') AS mes, min(partner_id) AS cp,
         coalesce(sum(CASE WHEN transaction_type_id = 1 THEN transaction_amount END), 0) AS deposits,
         coalesce(sum(CASE WHEN transaction_type_id = 2 THEN transaction_amount END), 0) AS withdrawals
  FROM c GROUP BY ALL)
SELECT coalesce(lm.partner_player_id, cm.partner_player_id) AS partner_player_id, coalesce(lm.mes, cm.mes) AS mes,
       coalesce(lp, cp) AS partner_id, coalesce(wagers, 0) AS wagers, coalesce(stakes, 0) AS stakes,
       coalesce(stakes_bonus, 0) AS stakes_bonus, coalesce(prizes, 0) AS prizes, coalesce(conversions, 0) AS conversions,
       coalesce(deposits, 0) AS deposits, coalesce(withdrawals, 0) AS withdrawals,
       coalesce(wagers, 0) > 0 OR coalesce(deposits, 0) > 0 AS activo
FROM lm FULL JOIN cm ON lm.partner_player_id = cm.partner_player_id AND lm.mes = cm.mes
