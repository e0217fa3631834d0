"""Readers and writers: raw landed tables, roster payloads, and stored history tables."""
