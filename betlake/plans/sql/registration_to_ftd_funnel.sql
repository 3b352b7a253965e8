-- Registrations and first deposits within 7 and 30 days, per tenant and registration month.
WITH b AS (SELECT DISTINCT partner, id, created_date, CAST(partner AS VARCHAR) || CAST(id AS VARCHAR) AS k
           FROM punters WHERE type = 3 AND status <> 1),
coh AS (SELECT partner_player_id AS k, min(FTD_approval_date) AS f FROM cash_transactions
        WHERE partner_transaction_id = FTD_partner_transaction_id AND FTD_approval_date IS NOT NULL GROUP BY 1)
SELECT partner AS partner_id, strftime(created_date, '%Y-%m') AS camada_registro, count(*) AS registered,
       count(*) FILTER (WHERE f >= created_date AND f <= created_date + INTERVAL 7 DAY) AS ftd_7,
       count(*) FILTER (WHERE f >= created_date AND f <= created_date + INTERVAL 30 DAY) AS ftd_30,
       count(f) AS ftd_ever
FROM b LEFT JOIN coh USING (k) GROUP BY ALL
