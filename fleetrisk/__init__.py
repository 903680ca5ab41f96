"""Fleet driver-risk analytics on Spark.

Cleans vehicle safety alarms and the accident register, builds one feature row
per driver, trains and compares MLlib classifiers for accident, fatigue and
speeding risk, blends their scores into one risk index and returns every
dashboard panel as a DataFrame.

Sub-packages:

- ``functions``: Column expressions (key normalisation, number and time
  parsing, flags, risk bands).
- ``sources``: declared schemas, Parquet/CSV readers and writers, the
  workbook ingest job.
- ``operators``: DataFrame operators (cleaning, per-driver features,
  distributions, rankings, risk tables, evaluation, model fitting).
- ``plans``: composite jobs (driver summary, model training, dashboard
  report, full run) and one entry function per query.
- ``streaming``: Structured Streaming ingest, running counts, hourly windows
  and incremental upserts.
"""

__version__ = "0.1.0"
