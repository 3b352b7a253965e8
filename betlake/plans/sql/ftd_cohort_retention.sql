-- Active players k months after the first-deposit month, per tenant and cohort.
WITH coh AS (
  SELECT partner_player_id, strftime(min(FTD_approval_date), '%Y-%m') AS camada
  FROM cash_transactions WHERE partner_transaction_id = FTD_partner_transaction_id AND FTD_approval_date IS NOT NULL
  GROUP BY 1),
spine AS (
  SELECT partner_player_id, camada, strftime(m, '%Y-%m') AS periodo
  FROM coh, unnest(generate_series(CAST(camada || '-01' AS DATE), DATE '2025-06-01', INTERVAL 1 MONTH)) AS t(m)),
act AS (
  SELECT partner_player_id, strftime(fecha_operacion, '%Y-%m') AS periodo FROM ledger WHERE operation_type_id = 4
  UNION
  SELECT partner_player_id, strftime(fecha, '%Y-%m') FROM cash_transactions WHERE transaction_type_id = 1 AND transaction_status_id = 2),
s AS (
  SELECT s.*, act.partner_player_id IS NOT NULL AS activo,
         row_number() OVER (PARTITION BY s.partner_player_id ORDER BY s.periodo) AS idx
  FROM spine s LEFT JOIN act USING (partner_player_id, periodo)),
r AS (
  SELECT *, CAST(idx - coalesce(max(CASE WHEN activo THEN idx END) OVER (PARTITION BY partner_player_id ORDER BY periodo
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS INTEGER) AS inactive_run,
         lag(activo) OVER (PARTITION BY partner_player_id ORDER BY periodo) AS prev_activo
  FROM s),
life AS (
  SELECT *, CASE WHEN periodo = camada THEN 'FTD' WHEN activo AND prev_activo THEN 'Fidelización' WHEN activo THEN 'Recupero'
            WHEN inactive_run <= 2 THEN 'Churn' ELSE 'Abandono' END AS status,
         lag(inactive_run) OVER (PARTITION BY partner_player_id ORDER BY periodo) AS prev_run
  FROM r),
pp AS (SELECT partner_player_id, min(partner_id) AS partner_id FROM cash_transactions GROUP BY 1)
SELECT pp.partner_id, camada AS cohort,
       CAST(date_diff('month', CAST(camada || '-01' AS DATE), CAST(periodo || '-01' AS DATE)) AS INTEGER) AS k,
       count(*) AS cohort_size, count(*) FILTER (WHERE activo) AS active,
       CAST(count(*) FILTER (WHERE activo) AS DOUBLE) / count(*) AS rate
FROM life JOIN pp USING (partner_player_id) GROUP BY ALL
