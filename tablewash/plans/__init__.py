"""Film ETL jobs built from the operators.

Three sources describe the same films: scraped infoboxes (``wiki_records``), a catalogue
(``movie_metadata``) and viewer ``ratings``. Functions that take ``(spark, data_dir)`` are jobs
over the Parquet tables in that directory; the others accept any DataFrames with matching schemas.
The ``*_sql`` modules reimplement the jobs in DuckDB SQL as an independent reference for tests.
"""
