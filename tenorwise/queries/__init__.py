"""Predefined jobs over a directory of input tables.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that also write tables
take an ``output_dir``, which defaults to a temporary directory that lasts as long as the application.
"""
