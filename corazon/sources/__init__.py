"""Readers: the raw tables, code catalogs, landed text files, downloaded archives and snapshots."""
