-- Attempts per outcome and the number of alerts whose latest attempt ended in it.
WITH outcomes AS (
    SELECT attempt_id, event_key, attempted_at,
           CASE WHEN status_code IS NULL THEN 'network_error' WHEN status_code = 200 THEN 'success'
                WHEN status_code BETWEEN 200 AND 299 THEN 'warning' ELSE 'http_error' END AS outcome
    FROM delivery_log
),
final AS (
    SELECT event_key, arg_max(outcome, (attempted_at, attempt_id)) AS outcome FROM outcomes GROUP BY event_key
),
names AS (SELECT * FROM (VALUES ('success'), ('warning'), ('http_error'), ('network_error')) AS t(outcome))
SELECT n.outcome,
       (SELECT count(*) FROM outcomes o WHERE o.outcome = n.outcome) AS attempts,
       (SELECT count(*) FROM final f WHERE f.outcome = n.outcome) AS keys_final
FROM names n
