"""Batch jobs.

Every job takes a session and the folder of the input tables, and returns its result as a DataFrame.
Jobs that write also take ``output_dir``; without one they write to scratch space that lasts as long
as the session. Each ``*_sql`` module states the results of its neighbour in DuckDB SQL, for the tests.
"""
