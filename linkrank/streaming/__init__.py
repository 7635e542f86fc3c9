"""Structured Streaming jobs that incrementally update tables from the edit, recrawl and visit feeds."""
