-- Risk case 4: bonus converted to cash per player and month.
WITH a AS (SELECT partner_player_id, strftime(fecha_operacion, '%Y-%m') AS mes, sum(movement_amount) AS bono_conv
           FROM ledger WHERE operation_type_id = 5 GROUP BY 1, 2)
SELECT *, CASE WHEN bono_conv <= 10000.00 THEN 2 WHEN bono_conv <= 43500.00 THEN 4 ELSE 5 END AS Res4
FROM a WHERE bono_conv >= 0
