-- VIP segment of matched players.
WITH v AS (
  SELECT *, trim(player_ref) AS r,
         CASE WHEN instance IN ('DW0', 'DW1', 'DW2', 'DW3') THEN CAST(substr(instance, 3, 1) AS INTEGER) END AS vdw
  FROM vip_list),
m AS (
  SELECT DISTINCT p.dw, p.id, p.partner,
         upper(substr(trim(segment), 1, 1)) || lower(substr(trim(segment), 2)) AS vip
  FROM v JOIN punters p ON p.dw = v.vdw AND regexp_full_match(v.r, '[0-9]+') AND p.id = TRY_CAST(v.r AS BIGINT))
SELECT CAST(partner AS VARCHAR) || CAST(id AS VARCHAR) AS partner_player_id, dw, id AS player_id, min(vip) AS VIP
FROM m GROUP BY partner, dw, id
