"""Reading the store and reading and writing the archive tables."""

from nightjar.sources.archive import ArchiveTables
from nightjar.sources.store import Store, read_store, scan_store

__all__ = ["ArchiveTables", "Store", "read_store", "scan_store"]
