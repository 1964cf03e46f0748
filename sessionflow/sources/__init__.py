"""Readers and writers: Parquet tables, lossless tab-separated text, and
stored tables that jobs update between runs."""

from sessionflow.sources.tables import (
    read_late_plays,
    read_listeners,
    read_play_keys,
    read_plays,
    read_profile_keys,
    read_profile_updates,
    table_path,
)
from sessionflow.sources.tsv import read_staged, read_tsv, write_tsv

__all__ = [
    "read_late_plays",
    "read_listeners",
    "read_play_keys",
    "read_plays",
    "read_profile_keys",
    "read_profile_updates",
    "read_staged",
    "read_tsv",
    "table_path",
    "write_tsv",
]
