"""learnlytics: Spark-native analytics for learning-platform data.

Course completion rankings, subtitle keywords, exam statistics, log summaries and
live window counts over view and log streams, all written as DataFrame and
Structured Streaming jobs.

Subpackages:

* ``sources``   -- declared-schema readers, result sinks and stream sources.
* ``functions`` -- column expressions (tokenizing, point bands, pass rule, time parsing).
* ``operators`` -- DataFrame -> DataFrame building blocks (joins, top-k, pivots,
  sliding windows, co-viewing, prefix scans, models).
* ``plans``     -- named end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming jobs with exactly-once table sinks.
"""

__version__ = "0.1.0"
