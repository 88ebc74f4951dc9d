"""Readers and writers: feed tables, CSV shards and file-backed topics."""
