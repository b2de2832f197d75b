"""End-to-end jobs built from operators: one-off screens, staged runs and incremental updates."""
