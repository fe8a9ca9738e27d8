"""Query plans: one function per job, each taking DataFrames (or a table root)
and returning a DataFrame. Reference SQL used as a test oracle sits beside the
plan it checks."""
