"""roadlens: a Spark library for studying how weather and calendar conditions
relate to road-incident counts and severity.

Modules
-------
sources     reading the raw tables and writing/reusing saved tables
functions   column expressions: text parsing, calendar parts, p-values, HTML fields
operators   DataFrame -> DataFrame building blocks (cleaning, enrichment, panel
            features, profiling, tests, ML preparation, metrics, models, pages)
plans       whole jobs composed from operators, each taking (spark, folder)
streaming   Structured Streaming jobs over arriving incident reports
"""

__version__ = "0.1.0"
