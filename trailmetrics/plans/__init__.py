"""End-to-end jobs over a folder of input tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame; the
folder holds one Parquet dataset per input table.  These are what a scheduler
runs; the operators they call are reusable on any DataFrame of the right shape.
"""
