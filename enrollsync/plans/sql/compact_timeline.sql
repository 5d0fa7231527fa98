-- Rewrite the repeatedly fetched timeline as distinct events by day, with how late each one landed.
SELECT unit_id, event_type, user_id, event_time, CAST(timezone('UTC', event_time) AS DATE) AS event_date,
    min(polled_at) AS first_polled_at, count(*) AS copies,
    CAST(floor((epoch_us(min(polled_at)) - epoch_us(event_time)) / 1e6) AS BIGINT) AS delay_seconds
FROM unit_timeline
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY unit_id, event_type, user_id, event_time
