"""Readers and writers for the tables, directories and file formats that the jobs use."""
