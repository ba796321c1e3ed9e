"""aerolytics: Spark-native audit, cleaning and reporting for airline booking data.

The package is organised by role:

* ``sources``   - reading the raw tables with declared schemas, CSV import and export.
* ``functions`` - column expressions shared by every job (wall-clock times, localized
  names, exact integer ratios, departure delays, coordinates).
* ``operators`` - pure DataFrame-to-DataFrame operators: audits, cleaning, shared fact
  tables, graph algorithms, sketches and models.
* ``plans``     - runnable jobs ``(spark, data_dir) -> DataFrame`` that read the tables
  from a folder and apply the operators; one job per report.
* ``streaming`` - Structured Streaming versions of the incremental reports.
"""

__version__ = "0.2.0"
