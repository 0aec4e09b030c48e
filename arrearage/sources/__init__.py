"""Reading sources and writing stored tables and report outputs."""

from arrearage.sources.jdbc import read_jdbc
from arrearage.sources.storage import dataset_tag, materialize, publish, read_stored, storage_root
from arrearage.sources.tables import Sources, load_counts, read_source, read_sources

__all__ = [
    "Sources", "dataset_tag", "load_counts", "materialize", "publish", "read_jdbc",
    "read_source", "read_sources", "read_stored", "storage_root",
]
