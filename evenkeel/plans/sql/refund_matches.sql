WITH records AS (SELECT DISTINCT * FROM left_pairs),
pairs AS (
  SELECT r.rec_id, p.rec_id AS payment_id, p.amount_cents AS payment_cents,
         row_number() OVER (PARTITION BY r.rec_id ORDER BY p.event_time DESC, p.rec_id DESC) AS pos
  FROM records r JOIN records p ON p.key = r.key AND p.value = r.value AND p.event_time < r.event_time
  WHERE r.amount_cents < 0 AND p.amount_cents > 0
)
SELECT r.rec_id AS refund_id, r.key, r.value, r.amount_cents AS refund_cents, payment_id, payment_cents
FROM records r LEFT JOIN pairs ON pairs.rec_id = r.rec_id AND pos = 1
WHERE r.amount_cents < 0
