"""Readers: landed feed tables, raw page envelopes and JDBC tables."""
