"""Structured Streaming jobs.

Jobs that accept arbitrarily late rows cannot use a watermark, so a state store would grow without
bound. They use their output tables as state instead: each micro-batch looks up the affected keys
as of the start of the batch and writes only the changes. Results are independent of batch size,
arrival order and restarts. The state store holds only state that eventually expires: timeouts for
unfinished files, and message ids from the last few days.
"""
