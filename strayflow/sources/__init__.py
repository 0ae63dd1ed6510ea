"""Readers and writers for connection tables, CSV captures, saved detectors, stored results and reports."""
