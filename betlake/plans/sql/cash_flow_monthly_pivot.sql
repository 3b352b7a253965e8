-- Approved deposits, withdrawals and adjustments per player and month.
WITH c AS (SELECT DISTINCT * FROM cash_transactions WHERE transaction_status_id = 2)
SELECT partner_player_id, strftime(fecha, '%Y-%m') AS mes,
       coalesce(sum(CASE WHEN transaction_type_id = 1 THEN transaction_amount END), 0) AS deposits,
       coalesce(sum(CASE WHEN transaction_type_id = 2 THEN transaction_amount END), 0) AS withdrawals,
       coalesce(sum(CASE WHEN transaction_type_id = 3 THEN transaction_amount END), 0) AS adjustments,
       count(*) FILTER (WHERE transaction_type_id = 1) AS n_deposits,
       coalesce(sum(CASE WHEN transaction_type_id = 1 THEN transaction_amount END), 0)
         - coalesce(sum(CASE WHEN transaction_type_id = 2 THEN transaction_amount END), 0) AS net
FROM c GROUP BY ALL
