"""Jobs over a folder of landed tables: each reads what it needs and returns a DataFrame.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds the tables as
``<name>.parquet``.  Jobs that write results put them in a new folder under
the session's shared working folder (or ``out_dir``) and return what they
read back.
"""
