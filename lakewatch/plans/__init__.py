"""Batch jobs and reports over the lake's input tables.

Every public job takes ``(spark, root)``, where ``root`` is the folder holding the
input tables, plus keyword parameters, and returns a lazy DataFrame.
"""
