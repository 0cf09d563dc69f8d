"""stackwise: Spark jobs for electrolyser fault prediction and live plant telemetry.

The library is a set of ``DataFrame -> DataFrame`` functions. Batch jobs turn
run frames into trip labels, rolling features, classifiers and lead-time
reports; live jobs decode broker messages into readings, device state and fault
signatures, as batch queries or Structured Streaming queries.

Subpackages:

* ``sources``   -- table, CSV, JSON report, model and message readers/writers
* ``functions`` -- column expressions (cell statistics, physics, hashing, topics)
* ``operators`` -- frame, window, label, metric, split and message operators
* ``models``    -- Spark ML training, scoring and robustness experiments
* ``streaming`` -- Structured Streaming jobs over the broker log
* ``plans``     -- complete jobs over a folder of tables, one per query
"""

__version__ = "0.1.0"
