"""Structured Streaming jobs: ledger tables read as streams and kept current.

Every job writes its state and output under a folder derived from the job
name and its input path, inside the session's checkpoint folder, so a
stopped job started again resumes where it stopped: finished micro-batches
are not repeated and a replayed one writes the same result.
"""
