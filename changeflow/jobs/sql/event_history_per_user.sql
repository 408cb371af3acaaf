-- Every event version per user with validity intervals.
WITH versions AS (
    SELECT event_id, ts, user_id, event_type, value, props
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, ts
        ORDER BY event_id DESC NULLS LAST, event_type DESC NULLS LAST, value DESC NULLS LAST, props DESC NULLS LAST
    ) = 1
)
SELECT *, ts AS __START_AT, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS __END_AT
FROM versions
