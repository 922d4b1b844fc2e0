SELECT ticker_a, ticker_b, shared, shared / in_either AS jaccard FROM ticker_peers
