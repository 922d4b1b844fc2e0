WITH changes AS (
    SELECT * FROM page_facts WHERE watchers IS NOT NULL
    QUALIFY watchers IS DISTINCT FROM
        lag(watchers) OVER (PARTITION BY ticker ORDER BY fetched_at, snapshot_id)
)
SELECT ticker, snapshot_id, fetched_at AS valid_from, lead(fetched_at) OVER by_visit AS valid_to,
       watchers, watchers - lag(watchers) OVER by_visit AS gained
FROM changes
WINDOW by_visit AS (PARTITION BY ticker ORDER BY fetched_at, snapshot_id)
