"""Readers and writers: declared schemas, required-column checks, stage tables."""
