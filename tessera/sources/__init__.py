"""Readers and writers: input tables, GPS text files, the cell store and the index store."""
