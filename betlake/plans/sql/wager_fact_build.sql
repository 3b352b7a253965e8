-- Sports-wager fact at as_of = 2025-07-01: one distinct row per leg and stake/prize movement.
-- The allocation is rounded half away from zero in exact integer cents.
WITH legs AS (SELECT DISTINCT dw, id, coupon, event, live_betting, odds, provider FROM coupon_rows),
ev AS (SELECT DISTINCT dw, id, competition, start_date FROM sport_events),
le AS (SELECT l.*, e.competition, e.start_date,
              count(DISTINCT l.id) OVER (PARTITION BY l.dw, l.coupon, e.competition) AS legs_in_comp
       FROM legs l JOIN ev e ON e.dw = l.dw AND e.id = l.event),
j AS (
  SELECT le.*, c.created_date, c.player, c.bet_type, c.channel, c.room, co.resolution_date, co.size,
         co.odds AS c_odds, co.stake, co.status, p.partner, o.type AS op_type, m.amount, m.balance_type
  FROM le
  JOIN (SELECT DISTINCT dw, id, created_date, player, bet_type, channel, room FROM coupons) c ON c.dw = le.dw AND c.id = le.coupon
  JOIN (SELECT DISTINCT * FROM combinations) co ON co.dw = le.dw AND co.coupon = le.coupon
  JOIN (SELECT DISTINCT dw, id, partner FROM punters WHERE type = 3 AND status <> 1) p ON p.dw = c.dw AND p.id = c.player
  JOIN (SELECT DISTINCT * FROM wallet_operations WHERE type IN (3, 4)) o ON o.dw = le.dw AND o.event_reference = le.coupon
  JOIN (SELECT DISTINCT * FROM wallet_movements WHERE balance_type <> 15) m ON m.dw = o.dw AND m.operation = o.id)
SELECT DISTINCT created_date, resolution_date,
       CASE WHEN op_type = 3 AND resolution_date IS NOT NULL THEN CAST(resolution_date AS DATE) ELSE CAST(created_date AS DATE) END AS fecha,
       CAST(partner AS VARCHAR) || CAST(player AS VARCHAR) AS partner_player_id,
       CAST(partner AS VARCHAR) || CAST(id AS VARCHAR) AS partner_coupon_row_id, partner AS partner_id,
       coupon AS coupon_id, id AS row_id, size AS bet_size,
       CASE WHEN size > 1 THEN legs_in_comp ELSE 1 END AS cant_ap_evento,
       CASE WHEN size = 1 THEN 1 WHEN legs_in_comp = size THEN 2 ELSE 0 END AS evento_unico,
       CAST(partner AS VARCHAR) || CAST(event AS VARCHAR) AS partner_event_id, event AS event_id,
       CASE WHEN CAST(resolution_date AS DATE) < DATE '2025-07-01' THEN 'Resuelta'
            WHEN CAST(resolution_date AS DATE) = DATE '2025-07-01' OR CAST(start_date AS DATE) >= DATE '2025-07-01' THEN 'Pendiente'
            ELSE 'No Saldada' END AS resolucion,
       odds AS row_odds, c_odds AS combination_odds, stake AS combination_stake,
       CASE WHEN size <> 0 THEN CAST(sign(CAST(amount * 100 AS BIGINT)) * ((abs(CAST(amount * 100 AS BIGINT)) * 2 + abs(size)) // (2 * abs(size))) * sign(size) AS DECIMAL(15,0)) * 0.01 END AS row_amount, balance_type AS balance_type_id,
       status AS combination_status_id, op_type AS operation_type_id, bet_type AS bet_type_id,
       live_betting AS live_betting_id,
       CASE WHEN channel LIKE '%MOBILE%' THEN 'MOBILE' WHEN channel LIKE '%WEB%' THEN 'WEB' ELSE 'revisar' END AS coupon_channel,
       room AS room_id, provider AS provider_id,
       CASE WHEN bet_type BETWEEN 0 AND 99 AND balance_type BETWEEN 0 AND 99 AND status BETWEEN 0 AND 99
                 AND op_type BETWEEN 0 AND 99 AND live_betting BETWEEN 0 AND 99
            THEN lpad(CAST(bet_type AS VARCHAR), 2, '0') || lpad(CAST(balance_type AS VARCHAR), 2, '0')
                 || lpad(CAST(status AS VARCHAR), 2, '0') || lpad(CAST(op_type AS VARCHAR), 2, '0')
                 || lpad(CAST(live_betting AS VARCHAR), 2, '0') END AS diccionario_aadd
FROM j
