-- First-deposit cohort month per player from the declared first-deposit rows.
WITH f AS (
  SELECT partner_player_id, partner_id, FTD_approval_date,
         row_number() OVER (PARTITION BY partner_player_id ORDER BY FTD_approval_date, partner_id) AS rn
  FROM cash_transactions
  WHERE partner_transaction_id = FTD_partner_transaction_id AND FTD_approval_date IS NOT NULL)
SELECT partner_player_id, partner_id, FTD_approval_date, strftime(FTD_approval_date, '%Y-%m') AS Camada_deposito
FROM f WHERE rn = 1
