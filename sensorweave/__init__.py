"""sensorweave: time-stamped sensor data processing on Spark.

Every operator takes and returns Spark DataFrames.  Readings are kept in long
form (one row per device, channel and time), which lets a single plan cover
any number of channels and partitions ordered work by device and channel.

Sub-packages:
    sources    -- table readers, CSV line splitting, calibration documents
    functions  -- column-expression helpers (time parsing, tokens, names)
    operators  -- DataFrame -> DataFrame building blocks
    plans      -- complete jobs over a folder of tables, one per query
    streaming  -- Structured Streaming versions of the cell and hourly jobs
"""

__version__ = "0.1.0"
