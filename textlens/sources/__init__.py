"""Readers and writers for every table and file format that the jobs use."""
