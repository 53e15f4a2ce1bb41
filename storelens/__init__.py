"""storelens: retail, customer and review analytics as Spark DataFrame jobs.

The package is organised in layers:

* ``functions``  -- column expressions (parsing, text normalisation, rounding);
* ``sources``    -- readers for the raw tables and an idempotent batch sink;
* ``operators``  -- DataFrame operators (profiling, calendars, cleaning, RFM,
  clustering, text features, models, evaluation);
* ``plans``      -- end-to-end jobs and one query function per report, each
  taking ``(spark, folder)`` where ``folder`` holds the input tables;
* ``streaming``  -- Structured Streaming versions of the incremental reports.
"""

__version__ = "0.1.0"
