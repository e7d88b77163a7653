"""Structured Streaming jobs over landing folders: exactly-once ingest into
the lake, live Attack counts, daily counts with a watermark that counts late
flows, and port-scan windows."""
