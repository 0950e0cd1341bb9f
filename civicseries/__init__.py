"""Spark jobs for territorial public statistics.

The package turns landed statistical inputs (award extracts, saved award-search
pages, spreadsheet cells, utility CSV lines, public ledgers, population accounts
and vital counts) into tidy long tables, resamples them by month, quarter, year
or fiscal year, and runs per-series models (trend-cycle filtering, spline
interpolation, rate decomposition and damped-trend forecasts) as grouped Spark
jobs.

Layout:

* ``functions``  -- column expressions (name profiles, periods, amounts, labels,
  normal distribution helpers).  Pure ``Column`` code, no Python UDFs.
* ``sources``    -- readers that type and validate the landed tables.
* ``operators``  -- reusable DataFrame-to-DataFrame steps (resampling,
  year-over-year changes, month filling, quantiles, series models).
* ``plans``      -- end-to-end jobs, each a function of ``(spark, data_dir)``.
* ``streaming``  -- the checkpointed streaming award load.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions run by Python workers (grouped NumPy kernels, file decoders) are
# shipped by value, so executors need not have the package installed or on
# their path; a cluster that installs it loses nothing but a little pickling.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
