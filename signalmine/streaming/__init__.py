"""Structured Streaming jobs that incrementally update stored tables.

Report rows can arrive years late and must still be counted, so no job uses a watermark or evicts
state. Each job resumes from its checkpoint on restart, without losing or duplicating rows.
"""
