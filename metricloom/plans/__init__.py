"""Standard analyses that apply the operators and jobs to the raw tables with the team's parameters.

Each query takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as ``<name>.parquet``, and
returns a DataFrame. Queries that write output use a new workspace under the shared directory.
Queries that can be expressed in plain SQL have a ``.sql`` file of the same name alongside them.
"""
