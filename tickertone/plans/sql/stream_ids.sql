SELECT ticker, snapshot_id, stream_id, stream_id IS NOT NULL AS has_stream FROM latest_page_facts
