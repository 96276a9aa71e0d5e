"""Readers for input tables, files on storage and files stored as table rows."""
