"""Event-time session analytics on Apache Spark.

Subpackages:

* ``functions`` - Column expressions: point-time parsing and rendering,
  strict JSON line validation, pane labels.
* ``operators`` - DataFrame operators: sessions (sliced for skew), fixed
  windows, summaries, line validation, audits, counters.
* ``sources`` - table readers and adapters, NDJSON folders in and out.
* ``plans`` - complete jobs over tables and folders, with reference SQL.
* ``streaming`` - watermark-closed session and window streams, restartable
  side outputs.
"""
