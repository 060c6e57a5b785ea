"""scrubline: audit, clean and load tabular data with Spark DataFrames.

The package is organised by what the code does:

* ``functions``  column expressions shared by every operator (missing values,
  typed literals, rounding);
* ``operators``  DataFrame-to-DataFrame building blocks: cleaning, exact and
  approximate quantiles, quality reports, key checks, load ledgers, a risk model;
* ``sources``    CSV scan and sink, raw-zone staging, warehouse targets;
* ``plans``      the credit-application recipes and the jobs built from them;
* ``streaming``  the same cleaning and reports kept current over arriving rows.
"""

__version__ = "0.1.0"
