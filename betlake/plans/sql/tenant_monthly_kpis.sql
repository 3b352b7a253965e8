-- Monthly management figures per tenant.
WITH l AS (SELECT DISTINCT * FROM ledger), c AS (SELECT DISTINCT * FROM cash_transactions WHERE transaction_status_id = 2),
lm AS (SELECT partner_id, strftime(fecha_operacion, '%Y-%m') AS mes,
              count(DISTINCT CASE WHEN operation_type_id = 4 THEN partner_player_id END) AS active_players,
              coalesce(sum(CASE WHEN operation_type_id = 4 THEN -movement_amount END), 0) AS stakes,
              coalesce(sum(CASE WHEN operation_type_id = 3 THEN movement_amount END), 0) AS prizes
       FROM l GROUP BY ALL),
cm AS (SELECT partner_id, strftime(fecha, '%Y-%m') AS mes,
              coalesce(sum(CASE WHEN transaction_type_id = 1 THEN transaction_amount END), 0) AS deposits,
              coalesce(sum(CASE WHEN transaction_type_id = 2 THEN transaction_amount END), 0) AS withdrawals
       FROM c GROUP BY ALL),
coh AS (SELECT partner_player_id, arg_min(partner_id, FTD_approval_date) AS partner_id,
               strftime(min(FTD_approval_date), '%Y-%m') AS mes
        FROM cash_transactions WHERE partner_transaction_id = FTD_partner_transaction_id AND FTD_approval_date IS NOT NULL
        GROUP BY partner_player_id),
fm AS (SELECT partner_id, mes, count(*) AS ftds FROM coh GROUP BY ALL),
k AS (SELECT partner_id, mes FROM lm UNION SELECT partner_id, mes FROM cm UNION SELECT partner_id, mes FROM fm),
o AS (
  SELECT k.partner_id, k.mes, coalesce(active_players, 0) AS active_players, coalesce(stakes, 0) AS stakes,
         coalesce(prizes, 0) AS prizes, coalesce(stakes, 0) - coalesce(prizes, 0) AS ggr,
         coalesce(deposits, 0) AS deposits, coalesce(withdrawals, 0) AS withdrawals, coalesce(ftds, 0) AS ftds
  FROM k LEFT JOIN lm USING (partner_id, mes) LEFT JOIN cm USING (partner_id, mes) LEFT JOIN fm USING (partner_id, mes))
SELECT * FROM o
WHERE active_players <> 0 OR stakes <> 0 OR prizes <> 0 OR ggr <> 0 OR deposits <> 0 OR withdrawals <> 0 OR ftds <> 0
