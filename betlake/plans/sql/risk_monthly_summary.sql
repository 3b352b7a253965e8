-- Gap-free monthly risk summary of depositing players of the dimension, as_of = 2025-07-01.
WITH b AS (SELECT DISTINCT CAST(partner AS VARCHAR) || CAST(id AS VARCHAR) AS k, partner AS partner_id, dw, id
           FROM punters WHERE type = 3 AND status <> 1 AND created_date < TIMESTAMP '2025-07-01 00:00:00'),
u AS (SELECT k, partner_id FROM b WHERE k IN (SELECT k FROM b GROUP BY k HAVING count(*) = 1)),
coh AS (SELECT partner_player_id AS k, strftime(min(FTD_approval_date), '%Y-%m') AS camada
        FROM cash_transactions WHERE partner_transaction_id = FTD_partner_transaction_id AND FTD_approval_date IS NOT NULL
        GROUP BY 1),
sp AS (SELECT u.partner_id, u.k, coh.camada, strftime(m, '%Y-%m') AS periodo
       FROM u JOIN coh USING (k), unnest(generate_series(CAST(coh.camada || '-01' AS DATE), DATE '2025-06-01', INTERVAL 1 MONTH)) AS t(m)),
rs AS (SELECT partner_player_id, mes, Resultado FROM {{risk_score}})
SELECT sp.partner_id, sp.k AS partner_player_id, sp.periodo, sp.camada AS FTD, coalesce(rs.Resultado, 1.00) AS Resultado
FROM sp LEFT JOIN rs ON rs.partner_player_id = sp.k AND rs.mes = sp.periodo
