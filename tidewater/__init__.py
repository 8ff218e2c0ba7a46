"""tidewater: incremental warehouse loads and a star schema, as Spark DataFrame jobs.

The library lands operational tables (full or incremental loads driven by
high-water marks), stages them as views with hashed surrogate keys, keeps
type-1 dimensions and a fact table up to date by keyed merges, and checks the
results.  Every step is a DataFrame plan; only schemas, marks and counts reach
the driver.
"""

__version__ = "0.1.0"
