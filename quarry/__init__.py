"""quarry: DataFrame operators and jobs for mining survey, sales, contest and text tables on Spark.

Subpackages:

* ``sources``   - typed readers and writers (Parquet, CSV, text, catalog tables).
* ``functions`` - column expressions (amount parsing, money formatting, text normalisation).
* ``operators`` - reusable ``DataFrame -> DataFrame`` steps (cleaning, statistics, sampling,
  features, models, pattern mining, text and embeddings).
* ``plans``     - the jobs that compose operators over the stored tables.
* ``streaming`` - the survey cleaning and pay report run as Structured Streaming queries.
"""

__version__ = "0.1.0"
