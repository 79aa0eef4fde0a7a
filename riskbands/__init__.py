"""riskbands: one-day risk bands for equity portfolios on Apache Spark.

The library turns landed daily quotes or nine-column returns files into
daily returns, resamples that history reproducibly, and reports the
downside (5th percentile), median and upside (95th percentile) of each
holding and each fund, in percent and in dollars.  Every step is a
DataFrame -> DataFrame function built from Spark SQL expressions, so one
plan evaluates any number of symbols and portfolios.

Layout:

* ``sources``   - readers and writers for quote files, returns files,
                  fund configs, dollar lots and text reports.
* ``functions`` - column expressions (basis points, dollar values, text).
* ``operators`` - table operators: current quotes, returns, allocation,
                  scenarios, resampling and weighted percentiles.
* ``plans``     - the risk jobs composed from the operators, and the
                  table-folder jobs that run them.
* ``streaming`` - incremental maintenance of current quotes and returns.
"""

__version__ = "0.1.0"
