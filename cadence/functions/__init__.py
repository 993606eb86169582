"""Column expressions used inside the jobs: time text, fields, charsets and JSON."""
