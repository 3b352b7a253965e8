-- Daily GGR and wager count per tenant, copies of a movement counted once.
SELECT partner_id, CAST(fecha_operacion AS DATE) AS dia, sum(-movement_amount) AS ggr,
       count(*) FILTER (WHERE operation_type_id = 4) AS wagers
FROM (SELECT DISTINCT * FROM ledger) WHERE operation_type_id IN (3, 4) GROUP BY ALL
