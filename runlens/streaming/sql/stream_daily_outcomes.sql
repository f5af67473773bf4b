SELECT day, count(*) AS uploads, count(*) FILTER (win) AS wins,
       count(*) FILTER (NOT win AND was_abandoned) AS abandoned, count(*) FILTER (died) AS deaths,
       count(*) FILTER (win IS NULL) AS undecided,
       count(*) FILTER (epoch_us(received_at) > (start_time + 48 * 3600) * 1000000) AS late_uploads
FROM uploads WHERE NOT is_delete AND day IS NOT NULL
GROUP BY day
