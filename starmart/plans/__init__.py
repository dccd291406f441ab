"""Jobs and reports built from the operators, one function per job.

Every public job takes ``(spark, source_dir)``: the folder holding the landed
inputs (see :mod:`starmart.sources.landed`) and returns a DataFrame.
"""
