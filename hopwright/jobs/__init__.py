"""End-to-end jobs that read inputs, run operators, and write tables and reports to a directory."""
