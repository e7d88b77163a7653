"""Jobs that read, write and reconcile: the lake, the daily fact load, the
dimension refresh, the report job, and ``jobs`` with one function per query
over a folder of tables."""
