"""Data sources and sinks: table definitions, raw CSV and JSON payloads, writers and upsert tables."""
