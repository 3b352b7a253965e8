-- Monthly GGR, stakes and prizes per tenant and vertical over verbatim-deduplicated ledger rows.
WITH l AS (SELECT DISTINCT * FROM ledger WHERE operation_type_id IN (3, 4))
SELECT partner_id, service_legal_type, strftime(fecha_operacion, '%Y-%m') AS mes,
       coalesce(sum(CASE WHEN operation_type_id = 4 AND balance_type_id = 1 THEN -movement_amount END), 0) AS stakes_cash,
       coalesce(sum(CASE WHEN operation_type_id = 4 AND balance_type_id = 8 THEN -movement_amount END), 0) AS stakes_bonus,
       coalesce(sum(CASE WHEN operation_type_id = 3 THEN movement_amount END), 0) AS prizes,
       coalesce(sum(-movement_amount), 0) AS ggr,
       count(DISTINCT partner_player_id) AS players
FROM l GROUP BY ALL
