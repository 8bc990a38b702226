"""Structured Streaming jobs.

Functions that take a stream return a writer with a checkpoint location but no trigger. Start it
with any trigger to keep it running, or pass it to ``run_available_now`` to process the available
input and stop. The ``stream_*`` jobs do the latter on the shop's tables and return their final
state. When rerun with the same ``store_dir``, they resume from their checkpoint.
"""
