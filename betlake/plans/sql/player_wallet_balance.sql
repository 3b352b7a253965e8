-- Current cash, bonus and total balance per player.
SELECT partner_player_id,
       coalesce(sum(CASE WHEN balance_type_id = 1 THEN coalesce(balance_amount, 0) END), 0) AS cash,
       coalesce(sum(CASE WHEN balance_type_id = 8 THEN coalesce(balance_amount, 0) END), 0) AS bonus,
       coalesce(sum(CASE WHEN balance_type_id = 1 THEN coalesce(balance_amount, 0) END), 0)
         + coalesce(sum(CASE WHEN balance_type_id = 8 THEN coalesce(balance_amount, 0) END), 0) AS total
FROM wallet_balances GROUP BY partner_player_id
