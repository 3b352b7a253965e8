-- Monthly risk matrix of known players at as_of = 2025-07-01.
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
c1 AS (SELECT CAST(p.partner AS VARCHAR) || CAST(p.id AS VARCHAR) AS k, strftime(coalesce(co.resolution_date, c.created_date), '%Y-%m') AS mes,
              count(DISTINCT (c.dw, c.id)) AS cant_CashOut, 5 AS Res1
       FROM coupons c JOIN combinations co ON co.dw = c.dw AND co.coupon = c.id AND co.status = 6
       JOIN punters p ON p.dw = c.dw AND p.id = c.player AND p.type = 3 AND p.status <> 1 GROUP BY 1, 2),
c2 AS (SELECT CAST(p.partner AS VARCHAR) || CAST(p.id AS VARCHAR) AS k, strftime(c.created_date, '%Y-%m') AS mes,
              count(DISTINCT (c.dw, c.id)) AS cant_ApCuotaBaja, 5 AS Res2
       FROM coupons c JOIN combinations co ON co.dw = c.dw AND co.coupon = c.id AND co.status <> 2 AND co.odds BETWEEN 1.0000 AND 1.0700
       JOIN punters p ON p.dw = c.dw AND p.id = c.player AND p.type = 3 AND p.status <> 1 GROUP BY 1, 2),
c3a AS (SELECT CAST(p.partner AS VARCHAR) || CAST(p.id AS VARCHAR) AS k, strftime(l.created_date, '%Y-%m') AS mes,
               count(DISTINCT lower(trim(l.ip_address))) AS cant_ips
        FROM login_ips l JOIN (SELECT DISTINCT dw, id, partner FROM punters) p ON p.dw = l.dw AND p.id = l.player
        WHERE l.ip_address IS NOT NULL AND trim(l.ip_address) <> '' GROUP BY 1, 2),
c3 AS (SELECT *, CASE WHEN cant_ips <= 9 THEN 1 WHEN cant_ips <= 19 THEN 2 WHEN cant_ips <= 29 THEN 4 ELSE 5 END AS Res3 FROM c3a),
c4 AS (SELECT k, mes, bono_conv, CASE WHEN bono_conv <= 10000.00 THEN 2 WHEN bono_conv <= 43500.00 THEN 4 ELSE 5 END AS Res4
       FROM (SELECT partner_player_id AS k, strftime(fecha_operacion, '%Y-%m') AS mes, sum(movement_amount) AS bono_conv
             FROM ledger WHERE operation_type_id = 5 GROUP BY 1, 2) WHERE bono_conv >= 0),
c5 AS (SELECT *, CASE WHEN GGR < 0 AND Ap_Bono > Ap_Eftvo THEN 5 ELSE 1 END AS Res5
       FROM (SELECT partner_player_id AS k, strftime(fecha_operacion, '%Y-%m') AS mes, sum(-movement_amount) AS GGR,
                    coalesce(sum(CASE WHEN operation_type_id = 4 AND balance_type_id = 1 THEN -movement_amount END), 0) AS Ap_Eftvo,
                    coalesce(sum(CASE WHEN operation_type_id = 4 AND balance_type_id = 8 THEN -movement_amount END), 0) AS Ap_Bono
             FROM ledger WHERE operation_type_id IN (3, 4) GROUP BY 1, 2)),
b AS (SELECT partner_player_id AS k, sum(coalesce(balance_amount, 0)) AS s FROM wallet_balances WHERE balance_type_id IN (1, 8) GROUP BY 1),
c6 AS (SELECT m.*, coalesce(b.s, 0) AS Saldo_Disponible,
              CASE WHEN Deposito < Retiro + coalesce(b.s, 0) THEN
                CASE WHEN Deposito <= 100000.00 THEN 2 WHEN Deposito <= 200000.00 THEN 4 ELSE 5 END ELSE 1 END AS Res6
       FROM (SELECT partner_player_id AS k, strftime(fecha, '%Y-%m') AS mes,
                    coalesce(sum(CASE WHEN transaction_type_id = 1 THEN transaction_amount END), 0) AS Deposito,
                    coalesce(sum(CASE WHEN transaction_type_id = 2 THEN transaction_amount END), 0) AS Retiro
             FROM cash_transactions WHERE transaction_status_id = 2 AND transaction_type_id IN (1, 2) GROUP BY 1, 2) m
       LEFT JOIN b USING (k)),
c7 AS (SELECT partner_player_id AS k, periodo AS mes,
              CASE WHEN status = 'FTD' OR (status = 'Recupero' AND prev_run >= 3) THEN 5 ELSE 1 END AS Res7 FROM life),
a8 AS (SELECT DISTINCT CAST(partner AS VARCHAR) || CAST(id AS VARCHAR) AS k, password, status
       FROM (SELECT DISTINCT * FROM punters) WHERE password IS NOT NULL),
g8 AS (SELECT password, count(DISTINCT k) AS n, max(CASE WHEN status = 7 THEN 1 ELSE 0 END) AS any7 FROM a8 GROUP BY 1),
c8 AS (SELECT k, CASE WHEN max(any7) = 1 THEN 5 ELSE 3 END AS Res8
       FROM (SELECT DISTINCT a8.k, g8.n, g8.any7 FROM a8 JOIN g8 USING (password)) GROUP BY k HAVING max(n) >= 2),
keys AS (SELECT k, mes FROM c1 UNION SELECT k, mes FROM c2 UNION SELECT k, mes FROM c3 UNION SELECT k, mes FROM c4
         UNION SELECT k, mes FROM c5 UNION SELECT k, mes FROM c6 UNION SELECT k, mes FROM c7),
known AS (SELECT DISTINCT CAST(partner AS VARCHAR) || CAST(id AS VARCHAR) AS k, partner AS partner_id
          FROM punters WHERE type = 3 AND status <> 1),
x AS (
  SELECT keys.k AS partner_player_id, keys.mes, known.partner_id, coh.camada AS FTD,
         coalesce(Res1, 1) AS Res1, coalesce(Res2, 1) AS Res2, coalesce(Res3, 1) AS Res3, coalesce(Res4, 1) AS Res4,
         coalesce(Res5, 1) AS Res5, coalesce(Res6, 1) AS Res6, coalesce(Res7, 1) AS Res7, coalesce(Res8, 1) AS Res8,
         coalesce(cant_CashOut, 0) AS cant_CashOut, coalesce(cant_ApCuotaBaja, 0) AS cant_ApCuotaBaja,
         coalesce(cant_ips, 0) AS cant_ips, coalesce(bono_conv, 0) AS bono_conv, coalesce(GGR, 0) AS GGR,
         coalesce(Ap_Eftvo, 0) AS Ap_Eftvo, coalesce(Ap_Bono, 0) AS Ap_Bono, coalesce(Deposito, 0) AS Deposito,
         coalesce(Retiro, 0) AS Retiro, coalesce(Saldo_Disponible, 0) AS Saldo_Disponible
  FROM keys JOIN known USING (k)
  LEFT JOIN c1 USING (k, mes) LEFT JOIN c2 USING (k, mes) LEFT JOIN c3 USING (k, mes) LEFT JOIN c4 USING (k, mes)
  LEFT JOIN c5 USING (k, mes) LEFT JOIN c6 USING (k, mes) LEFT JOIN c7 USING (k, mes) LEFT JOIN c8 USING (k)
  LEFT JOIN coh ON coh.partner_player_id = keys.k)
SELECT partner_player_id, mes, partner_id, FTD, Res1, Res2, Res3, Res4, Res5, Res6, Res7, Res8,
       CAST((9 * Res1 + 9 * Res2 + 7 * Res3 + 7 * Res4 + 18 * Res5 + 18 * Res6 + 14 * Res7 + 18 * Res8) AS DECIMAL(10,0)) / 100 AS Resultado,
       cant_CashOut, cant_ApCuotaBaja, cant_ips, bono_conv, GGR, Ap_Eftvo, Ap_Bono, Deposito, Retiro, Saldo_Disponible
FROM x
