-- Player type by sports versus casino share of wagered amount.
WITH w AS (SELECT * FROM ledger WHERE operation_type_id = 4 AND movement_amount <= 0),
s AS (SELECT partner_player_id,
             coalesce(sum(CASE WHEN service_legal_type = 'Apuestas Deportivas' THEN -movement_amount END), 0) AS aadd,
             coalesce(sum(CASE WHEN service_legal_type IN ('Slots', 'Casino Vivo') THEN -movement_amount END), 0) AS casino
      FROM w GROUP BY 1),
q AS (SELECT partner_player_id,
        CAST(CASE WHEN aadd + casino <> 0 THEN round(aadd * 100 / (aadd + casino), 2) ELSE 0 END AS DECIMAL(5,2)) AS pct_aadd,
        CAST(CASE WHEN aadd + casino <> 0 THEN round(casino * 100 / (aadd + casino), 2) ELSE 0 END AS DECIMAL(5,2)) AS pct_casino
      FROM s)
SELECT *, CASE WHEN pct_aadd = 100 THEN 'AADD Puro' WHEN pct_casino = 100 THEN 'Casino Puro'
               WHEN pct_aadd >= 70 THEN 'AADD Mixtos' WHEN pct_aadd >= 30 THEN 'Mixto'
               WHEN pct_aadd = 0 AND pct_casino = 0 THEN 'Apuesta Rechazada' WHEN pct_aadd < 30 THEN 'Casino Mixto'
               ELSE 'Revisar' END AS Tipo_Jugador
FROM q
