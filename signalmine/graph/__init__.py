"""The drug-drug network built from signals, and graph algorithms for analyzing it."""
