"""Data I/O: explicit schemas, input tables, the message store and output tables."""
