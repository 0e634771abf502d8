"""Predefined jobs that run on a dataset folder, each a function of ``(spark, data_dir)``.

Every job reads the folder's input tables and builds any intermediate tables it needs. Published
tables go to a temporary warehouse in the shared checkpoint folder, so the input is never modified.
Reports, layer audits and models also accept the folder of an existing warehouse, in which case
they read its stored tables.
"""
