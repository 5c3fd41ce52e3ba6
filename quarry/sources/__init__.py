"""Sources and sinks: named parquet tables and the line-oriented text formats
(plain lines, ``key<sep>payload`` lines and ``(a,b)`` tuple text)."""
