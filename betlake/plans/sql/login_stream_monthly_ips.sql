-- Distinct login addresses and logins per replica account and month.
WITH l AS (SELECT dw, player, strftime(created_date, '%Y-%m') AS mes, lower(trim(ip_address)) AS addr FROM login_ips)
SELECT dw, player, mes, count(DISTINCT CASE WHEN addr <> '' THEN addr END) AS ips, count(*) AS logins
FROM l GROUP BY ALL HAVING count(DISTINCT CASE WHEN addr <> '' THEN addr END) > 0
