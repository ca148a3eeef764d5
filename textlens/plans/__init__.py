"""End-to-end batch jobs that read input files or tables and write their results."""
