"""featurewright: a Spark-native feature engineering and feature store library.

It cleans raw transactions with JSON payloads, derives per-customer aggregate,
calendar and rolling-window features, keeps them in an append-only versioned
feature log, serves them as latest values or as of any moment, and trains and
scores Spark ML forests on them.  Everything is expressed as DataFrame plans so
that Catalyst and adaptive execution choose the physical strategy.

Sub-packages:
    sources    -- typed table readers, the on-disk store layout and writers
    functions  -- column expressions (JSON fields, calendar parts, hashing)
    operators  -- DataFrame -> DataFrame building blocks
    plans      -- runnable jobs of (spark, data_dir) built from the operators
    streaming  -- Structured Streaming versions of ingest and refresh jobs
"""

__version__ = "0.1.0"
