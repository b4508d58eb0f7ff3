"""factorlake: empirical asset-pricing data work as Spark DataFrame plans.

The package cleans security returns and company accounts, links them point in
time, sorts securities into portfolios on exchange breakpoints, builds
value-weighted size, value, profitability and investment factors, and compares
them with published series.  Every function takes and returns lazy DataFrames
(or a SparkSession and a data folder), so the same code runs on a laptop and on
a cluster; nothing is collected to the driver except small metadata.

Layout:
    sources    declared schemas, raw-table readers, JDBC and CSV readers, the table store
    functions  column expressions: dates, accounting and market measures, statistics
    operators  generic DataFrame operators: interval joins, windows, breakpoints, aggregates
    plans      the research jobs built from the operators
    streaming  incremental maintenance of the prepared tables
"""

__version__ = "0.1.0"
