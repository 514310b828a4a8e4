"""The daily city report and the daily facts it is built from.

Each module turns source DataFrames into rollups by day and city; ``report`` combines them, and
``queries`` runs them on a folder of Parquet tables.
"""
