"""Readers and writers for quarterly files, stage tables, GEXF documents and updatable tables."""
