"""Structured Streaming jobs on the live feed. Each resumes from its checkpoint without losing or duplicating rows."""
