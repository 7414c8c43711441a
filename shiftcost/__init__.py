"""shiftcost: attendance records to monthly labor-cost figures, on Spark.

The library reads timesheet and employee tables, removes duplicate punches,
repairs missing and overnight clock times, joins the HR roster and computes
pay per hour worked for each branch and month. Reports are published by full
refresh or by an idempotent keyed load. Every step is a ``DataFrame ->
DataFrame`` function built from Spark's own operators, so Catalyst plans the
whole job and nothing passes through the driver.
"""

__version__ = "0.1.0"
