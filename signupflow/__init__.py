"""Spark jobs for a user sign-up stream: publish, ingest, decode, count, deduplicate and audit.

`signupflow.plans` holds ready jobs over a folder of landed tables, `signupflow.streaming`
the live Structured Streaming jobs, and `python -m signupflow` their command line.
"""
