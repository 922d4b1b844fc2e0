"""PII detection and redaction.

Permissive patterns generate overlapping candidates (``candidates``). Boosted trees (``boosting``)
score each one by its format and context, and calibrated thresholds determine which are redacted
(``redaction``).
"""
