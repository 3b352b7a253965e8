-- Risk case 6: deposits short of withdrawals plus current balance.
WITH m AS (
  SELECT partner_player_id, strftime(fecha, '%Y-%m') AS mes,
         coalesce(sum(CASE WHEN transaction_type_id = 1 THEN transaction_amount END), 0) AS Deposito,
         coalesce(sum(CASE WHEN transaction_type_id = 2 THEN transaction_amount END), 0) AS Retiro
  FROM cash_transactions WHERE transaction_status_id = 2 AND transaction_type_id IN (1, 2) GROUP BY 1, 2),
b AS (SELECT partner_player_id, sum(coalesce(balance_amount, 0)) AS s FROM wallet_balances WHERE balance_type_id IN (1, 8) GROUP BY 1)
SELECT m.*, coalesce(b.s, 0) AS Saldo_Disponible,
       CASE WHEN Deposito < Retiro + coalesce(b.s, 0) THEN
         CASE WHEN Deposito <= 100000.00 THEN 2 WHEN Deposito <= 200000.00 THEN 4 ELSE 5 END ELSE 1 END AS Res6
FROM m LEFT JOIN b USING (partner_player_id)
