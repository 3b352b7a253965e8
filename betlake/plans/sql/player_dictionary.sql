-- Every observed gender x type x status combination with its six-digit code.
WITH g AS (SELECT DISTINCT gender FROM punters WHERE gender BETWEEN 0 AND 99),
t AS (SELECT DISTINCT type AS player_type FROM punters WHERE type BETWEEN 0 AND 99),
s AS (SELECT DISTINCT status AS player_status FROM punters WHERE status BETWEEN 0 AND 99)
SELECT lpad(CAST(gender AS VARCHAR), 2, '0') || lpad(CAST(player_type AS VARCHAR), 2, '0')
         || lpad(CAST(player_status AS VARCHAR), 2, '0') AS relacion_player_g_t_s, gender, player_type, player_status
FROM g, t, s
