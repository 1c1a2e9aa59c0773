"""Job definitions, organised into one package per domain.

Each job has a companion function that takes ``(spark, data_dir)``, runs the job on a folder of
recorded streams and returns its final result. Each package's ``sql`` module defines the expected
results as plain DuckDB SQL reference queries, which the tests compare against.
"""
