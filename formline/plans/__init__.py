"""Jobs: operators composed into the questions users ask of the tables.

Each public job takes ``(spark, tables_dir)``, reads the tables it needs
from that folder with declared schemas, and returns a lazy DataFrame (jobs
that must write something write it first and return what they wrote).
"""
