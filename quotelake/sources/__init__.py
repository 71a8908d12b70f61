"""Readers and writers: the given tables, the raw and refined zones, the catalog."""
