"""Job entry points. Each takes ``(spark, data_dir)``, where ``data_dir`` holds the input tables.

They only wire the tables to the rest of the library. Jobs that write accept an ``output`` directory,
which defaults to shared scratch space that lasts for the lifetime of the process.
"""
