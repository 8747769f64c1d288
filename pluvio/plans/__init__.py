"""Whole jobs over a tables folder.

Each job takes a session and the folder holding the warehouse tables (one
``<table>.parquet`` dataset each) and returns a DataFrame; jobs that publish
tables write under the cluster's shared folder.
"""
