-- Login sessions split by more than 30 minutes of silence.
WITH l AS (SELECT DISTINCT dw, player, created_date, trim(ip_address) AS ip FROM login_ips),
t AS (SELECT DISTINCT dw, player, created_date FROM l),
g AS (SELECT *, CASE WHEN lag(created_date) OVER w IS NULL OR created_date > lag(created_date) OVER w + INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS brk
      FROM t WINDOW w AS (PARTITION BY dw, player ORDER BY created_date)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY dw, player ORDER BY created_date ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT s.dw, s.player, min(s.created_date) AS session_start, max(s.created_date) AS session_end,
       count(DISTINCT s.created_date) AS logins, count(DISTINCT l.ip) AS ips
FROM s JOIN l USING (dw, player, created_date) GROUP BY s.dw, s.player, s.sid
