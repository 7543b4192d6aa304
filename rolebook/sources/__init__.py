"""Reading tables with declared types, and the store that jobs write to."""

from rolebook.sources.tables import (
    Tables,
    dedupe_feed,
    read_feed,
    read_table,
    read_tables,
)
from rolebook.sources.store import Store, job_dir

__all__ = [
    "Tables", "Store", "dedupe_feed", "job_dir", "read_feed", "read_table", "read_tables",
]
