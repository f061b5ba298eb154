"""Structured Streaming jobs.

A job is an object whose ``start`` method attaches it to a streaming DataFrame. The functions taking
``(spark, source)`` replay a stored log through such a job and return its final stored output.
"""
