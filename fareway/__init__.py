"""fareway: a Spark-native pipeline for monthly taxi-trip files.

The library lands monthly trip files into a raw (bronze) layer while keeping an
append-only run log, profiles the raw data, derives a typed and flagged silver
layer that never drops a row, and labels clean trips with vendor, payment, rate
and zone dimensions (gold).  Every step is a DataFrame transformation or a Spark
job, so the same code runs on a laptop and on a large cluster.

Subpackages:

* ``functions``  -- column expressions shared by several steps (rules, casts,
  minute counting, month keys, daily windows, sequential numbering).
* ``operators``  -- ``DataFrame -> DataFrame`` steps: cleaning, dimensions,
  star joins, profiles, quality reports, run-log folding, windows, sketches.
* ``sources``    -- readers and writers: raw trip files, zone CSV, landing copy,
  month partitions and catalog views.
* ``plans``      -- table-level jobs that wire sources and operators together.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
