"""Feed scans (flat tables, JSON pages, CSV) and cleaning."""
