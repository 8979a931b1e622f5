"""devpulse: software-development activity analytics on Spark.

The package turns raw activity records of code repositories (repos, commits,
pull requests, issues, contributors and the API response pages they come
from) into typed landed datasets, staging views, a star schema of
dimensions, facts and aggregates, and data-quality reports.

Every step is a function of DataFrames, so Catalyst sees one plan from the
Parquet scan to the result. Library code never collects data rows and never
creates a session; ``devpulse.jobs`` holds the runnable entry points that
take a session and a data folder.
"""

__version__ = "0.1.0"
