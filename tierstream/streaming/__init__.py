"""Structured Streaming jobs: exactly-once landing, stateful fog/cloud models and live monitor views.

Every job takes its source stream, a checkpoint folder and its output folders,
and returns the started ``StreamingQuery``. Output written from
``foreachBatch`` is keyed by the micro-batch id and appended once, so a batch
replayed after a failure adds nothing and nothing is counted twice; no sink
ever deletes files.
"""
