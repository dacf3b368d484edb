"""chartprep: cleaning, validation and profiling of weekly music-chart exports on Spark.

Subpackages: `functions` (column expressions), `operators` (DataFrame -> DataFrame
steps, rules, profiles, quantiles, distributions), `sources` (landed CSV, manifest,
sinks), `plans` (the strict and lenient cleanings, incremental loads, delivery
merges), `streaming` (the same work on streams) and `jobs` (ready-made jobs over a
folder of input tables). `python -m chartprep --help` lists the command line.
"""

__version__ = "0.1.0"
