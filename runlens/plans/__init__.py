"""Batch jobs: each reads a source, applies operators and returns its main result.

Every job takes ``(spark, source)``. Jobs that publish tables or reports also take an ``output``
directory; if it is omitted, they write to temporary storage that lasts as long as the Spark application.
"""
