-- The 100 highest risk scores per tenant and month.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY partner_id, mes ORDER BY Resultado DESC, GGR, partner_player_id) AS rank
           FROM {{risk_score}})
SELECT partner_id, mes, rank, partner_player_id, Resultado, GGR, Res1, Res2, Res3, Res4, Res5, Res6, Res7, Res8
FROM r WHERE rank <= 100
