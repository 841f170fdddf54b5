"""Data sources and storage: files, databases, the catalog and the data lake."""

from marketlake.sources.base import Source
from marketlake.sources.catalog import CatalogSource
from marketlake.sources.files import FileSource, SourceLike, open_source
from marketlake.sources.jdbc import JdbcSource
from marketlake.sources.lake import Lake
from marketlake.sources.mixed import MixedSource

__all__ = [
    "CatalogSource",
    "FileSource",
    "JdbcSource",
    "Lake",
    "MixedSource",
    "Source",
    "SourceLike",
    "open_source",
]
