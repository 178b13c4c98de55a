-- Each delivery attempt classified by its status code and tied to the alert body it carried.
SELECT attempt_id, event_key, attempted_at,
       CASE WHEN status_code IS NULL THEN 'network_error' WHEN status_code = 200 THEN 'success'
                WHEN status_code BETWEEN 200 AND 299 THEN 'warning' ELSE 'http_error' END AS outcome,
       event_key IN (SELECT sha256(body) FROM alert_events) IS TRUE AS matched
FROM delivery_log
