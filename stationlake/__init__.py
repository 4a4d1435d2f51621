"""Daily weather-station warehouse jobs on Spark.

Reads landed snapshot archives of daily observation CSVs and fixed-width
station lists, cleans the observations (misfiled stations, keep-first dedup,
validation), loads them insert-only into year-partitioned staging and
measurement tables, computes monthly averages and checks the results with
column tests and row-count reconciliation.
"""
