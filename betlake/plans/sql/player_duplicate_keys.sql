-- Player keys held by more than one distinct ordinary account row.
SELECT CAST(partner AS VARCHAR) || CAST(id AS VARCHAR) AS partner_player_id, count(*) AS n
FROM (SELECT DISTINCT * FROM punters WHERE type = 3 AND status <> 1) GROUP BY 1 HAVING count(*) > 1
