"""Preparing text, web pages and embeddings for training language models.

Each module holds one operator over DataFrames and, at its end, the job that applies it to a
folder of stored tables. Operators select the columns they are told to read, so further columns
of their input, whatever their names, change nothing. A null text counts as an empty one.
"""
