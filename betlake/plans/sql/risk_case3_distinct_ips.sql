-- Risk case 3: distinct login addresses per player and month.
WITH a AS (
  SELECT CAST(p.partner AS VARCHAR) || CAST(p.id AS VARCHAR) AS partner_player_id, strftime(l.created_date, '%Y-%m') AS mes,
         count(DISTINCT lower(trim(l.ip_address))) AS cant_ips
  FROM login_ips l JOIN (SELECT DISTINCT dw, id, partner FROM punters) p ON p.dw = l.dw AND p.id = l.player
  WHERE l.ip_address IS NOT NULL AND trim(l.ip_address) <> ''
  GROUP BY 1, 2)
SELECT *, CASE WHEN cant_ips <= 9 THEN 1 WHEN cant_ips <= 19 THEN 2 WHEN cant_ips <= 29 THEN 4 ELSE 5 END AS Res3 FROM a
