"""Input schemas, and readers for tables, snapshots and exported files."""
