"""Predefined queries. Each takes a SparkSession and the input table directory and returns a DataFrame.

The queries run the operators and jobs with the defaults in `settings`. For other dates or meters, call the operators
and jobs directly. Queries that write tables or reports use a new directory under `spark.checkpoint.dir`.
If a query accepts `relations`, a keyword argument such as `customer_weather=Relation(...)` reads that table from a
database or another source instead of the input directory.
"""
