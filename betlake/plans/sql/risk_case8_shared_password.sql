-- Risk case 8: players sharing a password token with another player.
WITH a AS (SELECT DISTINCT CAST(partner AS VARCHAR) || CAST(id AS VARCHAR) AS k, password, status
           FROM (SELECT DISTINCT * FROM punters) WHERE password IS NOT NULL),
g AS (SELECT password, count(DISTINCT k) AS n, max(CASE WHEN status = 7 THEN 1 ELSE 0 END) AS any7 FROM a GROUP BY 1),
m AS (SELECT DISTINCT a.k, g.n, g.any7 FROM a JOIN g USING (password))
SELECT k AS partner_player_id, max(CASE WHEN n >= 2 THEN n END) AS n_sharers,
       CASE WHEN max(any7) = 1 THEN 5 ELSE 3 END AS Res8
FROM m GROUP BY k HAVING max(n) >= 2
