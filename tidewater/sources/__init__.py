"""Sources: the source catalog, change-capture tables, JDBC databases and files."""

from tidewater.sources.capture import ChangeCapture
from tidewater.sources.catalog import SourceCatalog, SourceColumn, TableSpec, read_load_specs, read_source

__all__ = ["ChangeCapture", "SourceCatalog", "SourceColumn", "TableSpec", "read_load_specs", "read_source"]
