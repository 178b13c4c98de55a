-- One row per distinct alert body: its earliest copy, number of copies and last arrival.
SELECT arg_min(event_offset, (received_at, event_offset)) AS event_offset, min(received_at) AS received_at,
       count(*) AS copies, max(received_at) AS last_received_at
FROM alert_events
GROUP BY body
