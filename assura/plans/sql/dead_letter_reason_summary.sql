-- Dead-letter log by original topic and rejection stage.
SELECT original_topic,
       CASE WHEN strpos(reason, ':') > 0 THEN substr(reason, 1, strpos(reason, ':') - 1) ELSE reason END AS stage,
       count(*) AS messages, count(DISTINCT raw) AS distinct_payloads,
       min(dlq_timestamp) AT TIME ZONE 'UTC' AS first_seen, max(dlq_timestamp) AT TIME ZONE 'UTC' AS last_seen
FROM dead_letter_log GROUP BY 1, 2
