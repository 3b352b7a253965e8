-- Risk case 5: house losses with bonus stakes above cash stakes.
WITH a AS (SELECT partner_player_id, strftime(fecha_operacion, '%Y-%m') AS mes, sum(-movement_amount) AS GGR,
                  coalesce(sum(CASE WHEN operation_type_id = 4 AND balance_type_id = 1 THEN -movement_amount END), 0) AS Ap_Eftvo,
                  coalesce(sum(CASE WHEN operation_type_id = 4 AND balance_type_id = 8 THEN -movement_amount END), 0) AS Ap_Bono
           FROM ledger WHERE operation_type_id IN (3, 4) GROUP BY 1, 2)
SELECT *, CASE WHEN GGR < 0 AND Ap_Bono > Ap_Eftvo THEN 5 ELSE 1 END AS Res5 FROM a
