"""End-to-end jobs and table-level entry points."""
