SELECT DISTINCT collection_name AS ticker FROM store_collections WHERE store_kind = 'ticker'
