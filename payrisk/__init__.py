"""payrisk: card-payment fraud analytics as composable Spark DataFrame functions.

Layers:

* ``payrisk.sources``   -- reading and writing lake tables, stream envelopes, snapshots.
* ``payrisk.functions`` -- column expressions (time parsing, channel clean-up, rule score).
* ``payrisk.operators`` -- DataFrame -> DataFrame building blocks (cleaning, gold, scoring,
  quality checks, warehouse maintenance, dashboard measures, features, a learned model).
* ``payrisk.plans``     -- batch jobs that chain operators over a lake folder.
* ``payrisk.streaming`` -- Structured Streaming jobs (scoring, landing, health metrics).
"""

__all__ = ["rules", "schemas", "session"]
