"""Streaming jobs.

Each job incrementally processes the data that arrived since its last run with the same ``output_dir``,
updates its output tables and returns their current contents.
"""
