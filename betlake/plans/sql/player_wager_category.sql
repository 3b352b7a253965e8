-- Player category by share of wagered amount.
WITH w AS (SELECT * FROM ledger WHERE operation_type_id = 4 AND movement_amount <= 0),
s AS (SELECT partner_player_id,
             coalesce(sum(CASE WHEN service_legal_type = 'Apuestas Deportivas' THEN -movement_amount END), 0) AS monto_aadd,
             coalesce(sum(CASE WHEN service_legal_type = 'Casino Vivo' THEN -movement_amount END), 0) AS monto_casino_vivo,
             coalesce(sum(CASE WHEN service_legal_type = 'Slots' THEN -movement_amount END), 0) AS monto_slots
      FROM w GROUP BY 1),
p AS (SELECT *, monto_aadd + monto_casino_vivo + monto_slots AS total FROM s),
q AS (SELECT *,
        CAST(CASE WHEN total <> 0 THEN round(monto_aadd * 100 / total, 2) ELSE 0 END AS DECIMAL(5,2)) AS pct_aadd,
        CAST(CASE WHEN total <> 0 THEN round(monto_casino_vivo * 100 / total, 2) ELSE 0 END AS DECIMAL(5,2)) AS pct_casino_vivo,
        CAST(CASE WHEN total <> 0 THEN round(monto_slots * 100 / total, 2) ELSE 0 END AS DECIMAL(5,2)) AS pct_slots
      FROM p)
SELECT partner_player_id, monto_aadd, monto_casino_vivo, monto_slots, pct_aadd, pct_casino_vivo, pct_slots,
       CASE WHEN pct_aadd >= 70 THEN 'AADD' WHEN pct_casino_vivo >= 70 THEN 'Casino Live' WHEN pct_slots >= 70 THEN 'Slots'
            WHEN monto_aadd = 0 AND monto_casino_vivo = 0 AND monto_slots = 0 THEN 'Apuesta Rechazada' ELSE 'Mixto' END AS Categoria
FROM q
