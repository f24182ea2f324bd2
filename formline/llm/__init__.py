"""Operators that prepare text for training language models.

Each module holds one operator over plain DataFrames; :mod:`formline.llm.jobs`
applies them to the tables in a folder.
"""
