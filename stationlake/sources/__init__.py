"""Readers and writers: lake tables, registry versions, raw payloads and remote fetches."""
