"""Runnable jobs: each reads stored tables from a folder and returns a DataFrame.

Every job takes (spark, data_dir) plus keyword parameters with defaults, so it can be run
as is over a folder of Parquet tables or scheduled with other parameters.
"""

import os

# Reporting time and accrual range of jobs that are given none. Without these settings it is
# now, and today. They let a whole schedule run as if on another day.
DEFAULT_AS_OF = os.environ.get("SOUK_AS_OF")
DEFAULT_ACCRUAL_START = os.environ.get("SOUK_ACCRUAL_START")
DEFAULT_ACCRUAL_END = os.environ.get("SOUK_ACCRUAL_END")
