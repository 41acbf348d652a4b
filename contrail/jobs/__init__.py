"""Ready-to-run jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the source tables as Parquet: ``state_payloads`` (landed snapshot
files), ``bronze_states`` (older flattened history) and ``registry_lines`` (registry dump
records). Every job derives its layers from those tables with the library's operators.
"""
