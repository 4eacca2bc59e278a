"""Readers and writers: input tables, CSV deliveries, JSON documents and versioned outputs."""
