-- VIP list rows matching no account, with the reason.
WITH v AS (
  SELECT *, trim(player_ref) AS r,
         CASE WHEN instance IN ('DW0', 'DW1', 'DW2', 'DW3') THEN CAST(substr(instance, 3, 1) AS INTEGER) END AS vdw
  FROM vip_list)
SELECT instance, player_ref, segment,
       CASE WHEN NOT regexp_full_match(r, '[0-9]+') THEN 'not_numeric' WHEN vdw IS NULL THEN 'bad_instance'
            ELSE 'no_player' END AS reason
FROM v
WHERE NOT EXISTS (SELECT 1 FROM punters p WHERE p.dw = v.vdw AND regexp_full_match(v.r, '[0-9]+')
                  AND p.id = TRY_CAST(v.r AS BIGINT))
