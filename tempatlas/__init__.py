"""tempatlas: weather-station temperature analytics on Spark.

Raw catalogue and reading lines go in; validated typed tables, annual and
daily climate statistics, data-quality audits, catalogue history and spatial
summaries come out, all as Spark DataFrame plans. See the README for the jobs.
"""

__version__ = "0.1.0"
