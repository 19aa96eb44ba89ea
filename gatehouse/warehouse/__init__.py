"""Jobs for analyst-facing tables: reports, imports, exports and incremental loads."""
