"""cadenza: music catalogue analytics on Spark.

The package turns a track catalogue (one row per track record) and a genre
summary table into rankings, yearly trends, data-quality reports and
popularity regressions.  Every operator takes and returns Spark DataFrames,
so the same code runs on a laptop session or a large cluster; the caller owns
the SparkSession and every path.

Sub-packages:

* ``sources``    - typed readers for the catalogue tables and the raw
                   delimited delivery lines (header checks, quarantine).
* ``functions``  - column expressions shared by the operators (artist
                   credits, release years, report number formatting).
* ``operators``  - the analyses: artist, year and genre rankings, quality
                   checks, approximate sketches, merges of deliveries.
* ``plans``      - multi-step jobs: the popularity model, text reports and
                   the jobs that write tables.
* ``streaming``  - Structured Streaming jobs that land deliveries and keep
                   running aggregates exactly once across restarts.
"""

__version__ = "0.1.0"
