"""Jobs: each reads the input tables from a data folder and returns its result.

Every job takes ``(spark, data_dir)`` plus optional settings, declares its
plan with DataFrame operators and leaves the physical strategy to Catalyst.
Jobs that persist tables write them under the session's checkpoint folder
and return the table read back, which also cuts the plan's lineage.
"""
