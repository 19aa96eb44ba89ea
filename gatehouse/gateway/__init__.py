"""Jobs that analyze REST gateway records: settings, responses, sessions and statements.

These tables contain duplicate rows. Jobs select only the id and required columns before calling
``distinct``, which keeps raw bodies and full logs out of the shuffle. Deduplication is skipped
when only the first or last row is needed, since duplicates do not affect the result.
"""
