-- Top 20 players by wagered amount per tenant and month.
WITH s AS (
  SELECT partner_id, strftime(fecha_operacion, '%Y-%m') AS mes, partner_player_id, sum(-movement_amount) AS wagered
  FROM ledger WHERE operation_type_id = 4 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY partner_id, mes ORDER BY wagered DESC, partner_player_id) AS rank FROM s)
SELECT partner_id, mes, rank, partner_player_id, wagered FROM r WHERE rank <= 20
