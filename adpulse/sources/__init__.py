"""Readers and writers: landing tables, the raw and refined zones, serving copy."""
