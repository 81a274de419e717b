"""Input schemas, table access, CSV loading and export."""
