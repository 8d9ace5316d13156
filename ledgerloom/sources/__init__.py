"""Readers for input tables and raw files, and the output tables written by jobs."""
