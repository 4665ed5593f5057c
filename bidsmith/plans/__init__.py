"""End-to-end jobs and queries over a tables folder."""
