-- Base player rows of the legacy replicas at as_of = 2025-07-01.
WITH p AS (SELECT DISTINCT * FROM punters WHERE type = 3 AND status <> 1),
b AS (SELECT *, CAST(floor(date_diff('day', birth_date, DATE '2025-07-01') / 365.25) AS INTEGER) AS edad FROM p)
SELECT CAST(partner AS VARCHAR) || CAST(id AS VARCHAR) AS partner_player_id, partner AS partner_id, dw, id AS player_id,
       alias AS player_alias, status AS player_status_id, type AS player_type_id,
       CASE WHEN middle_name IS NOT NULL THEN first_name || ' ' || middle_name ELSE first_name END AS nombre,
       last_name AS apellido, birth_date AS fecha_nacimiento, edad,
       CASE WHEN edad BETWEEN 18 AND 22 THEN '18 a 22' WHEN edad BETWEEN 23 AND 32 THEN '23 a 32'
            WHEN edad BETWEEN 33 AND 42 THEN '33 a 42' WHEN edad BETWEEN 43 AND 52 THEN '43 a 52'
            WHEN edad BETWEEN 53 AND 57 THEN '53 a 57' WHEN edad BETWEEN 58 AND 67 THEN '58 a 67'
            WHEN edad >= 68 THEN '68 o más' ELSE 'No Aplica' END AS rango_edad,
       created_date AS fecha_registro, strftime(created_date, '%Y-%m') AS camada_registro, exclusion_date AS fecha_exclusion,
       CASE WHEN gender BETWEEN 0 AND 99 AND type BETWEEN 0 AND 99 AND status BETWEEN 0 AND 99
            THEN lpad(CAST(gender AS VARCHAR), 2, '0') || lpad(CAST(type AS VARCHAR), 2, '0') || lpad(CAST(status AS VARCHAR), 2, '0')
       END AS relacion_diccionario_g_t_s
FROM b
