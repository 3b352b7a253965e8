-- The eight case results of each score row in long form.
WITH s AS (SELECT * FROM {{risk_score}}),
w AS (SELECT * FROM (VALUES (1, 0.09), (2, 0.09), (3, 0.07), (4, 0.07), (5, 0.18), (6, 0.18), (7, 0.14), (8, 0.18)) t(caso, weight))
SELECT partner_player_id, mes, caso,
       CASE caso WHEN 1 THEN Res1 WHEN 2 THEN Res2 WHEN 3 THEN Res3 WHEN 4 THEN Res4 WHEN 5 THEN Res5 WHEN 6 THEN Res6
                 WHEN 7 THEN Res7 ELSE Res8 END AS res, weight,
       CAST(CASE caso WHEN 1 THEN Res1 WHEN 2 THEN Res2 WHEN 3 THEN Res3 WHEN 4 THEN Res4 WHEN 5 THEN Res5 WHEN 6 THEN Res6
                 WHEN 7 THEN Res7 ELSE Res8 END * weight AS DECIMAL(10,2)) AS contribution
FROM s, w
