"""Brute-force reference implementations in plain Python, used to verify the Spark jobs.

A function named after a job takes the input tables and yields the expected rows as dictionaries.
"""
