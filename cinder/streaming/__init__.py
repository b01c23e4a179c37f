"""Structured Streaming versions of the ingest, windowing and scoring jobs.

Every stream follows one pattern: each micro-batch is first written to a
staging folder named by its batch id (so a replayed batch overwrites itself),
then the result rows of the keys that batch touched are recomputed from all
staged rows of those keys and written with dynamic partition overwrite.  The
final tables therefore equal the batch jobs' results whatever the arrival
order or batching, and a restart from the checkpoint loses and duplicates
nothing.
"""
