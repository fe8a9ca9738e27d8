"""evfleet: electric-bus fleet telemetry on Spark.

Batch and streaming jobs that decode fleet telemetry (GPS fixes, driver
fatigue verdicts, seat scans and J1939 CAN frames), keep partitioned archives
and keyed serving tables, and answer mileage, fatigue, crowdedness, CAN-signal
and capture-profiling questions across a whole fleet.

Every job is a function from DataFrames to a DataFrame, expressed with the
DataFrame API so that Catalyst plans it; Python runs on executors only where
the work is a per-record wire decode or an ordered fold.
"""

__version__ = "0.1.0"
