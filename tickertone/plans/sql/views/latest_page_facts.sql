SELECT * FROM page_facts
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, snapshot_id DESC) = 1
