SELECT collection_name AS author, messages, messages > 50 AS active,
       row_number() OVER (ORDER BY messages, collection_name) AS rank_no
FROM collection_sizes WHERE store_kind = 'user'
