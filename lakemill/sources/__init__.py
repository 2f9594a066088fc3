"""Readers and writers: typed loads of raw tables, file I/O chosen by format name,
catalog tables, and parsing of landed CSV text line by line."""
