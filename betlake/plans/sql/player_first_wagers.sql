-- First cash wager and first wager of any kind per player.
WITH ef AS (
  SELECT partner_player_id, service_legal_type AS primera_apuesta_ef, fecha_operacion AS fecha_primera_apuesta_ef,
         row_number() OVER (PARTITION BY partner_player_id ORDER BY fecha_operacion, movement_id) AS rn
  FROM ledger WHERE operation_type_id = 4 AND balance_type_id = 1),
ab AS (
  SELECT partner_player_id, service_legal_type AS primera_apuesta_abs, fecha_operacion AS fecha_primera_apuesta_abs,
         row_number() OVER (PARTITION BY partner_player_id ORDER BY fecha_operacion, movement_id) AS rn
  FROM ledger WHERE operation_type_id = 4 AND movement_amount <= 0)
SELECT coalesce(ef.partner_player_id, ab.partner_player_id) AS partner_player_id, primera_apuesta_ef,
       fecha_primera_apuesta_ef, primera_apuesta_abs, fecha_primera_apuesta_abs
FROM (SELECT * FROM ef WHERE rn = 1) ef FULL JOIN (SELECT * FROM ab WHERE rn = 1) ab USING (partner_player_id)
