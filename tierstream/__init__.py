"""tierstream: edge-to-cloud telemetry and payment monitoring as Spark jobs.

The package turns topic logs landed from a message broker (sensor readings,
model-weight messages and mobile-money transactions) and a labelled card
dataset into typed tables, monitoring reports, federated model weights and
balanced per-agency shards. Everything is expressed with the DataFrame API so
that Catalyst plans it and the work scales with the cluster.

Layout:

* ``functions``  column expressions (exact rounding, JSON decoding, UTC time parts)
* ``sources``    feed tables, CSV shards and file-backed topics
* ``operators``  DataFrame -> DataFrame building blocks
* ``streaming``  Structured Streaming jobs with checkpoints and idempotent sinks
* ``plans``      complete jobs that read a folder of tables and return a result
"""

__version__ = "0.1.0"
