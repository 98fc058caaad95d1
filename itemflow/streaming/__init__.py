"""Structured Streaming jobs. Each returns its running query and resumes from its checkpoint.

With a `trigger_interval` such as '5 seconds', a query runs until stopped. Without one, it
processes all available data and terminates.
"""
