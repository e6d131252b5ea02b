"""DataFrame -> DataFrame building blocks.

Every operator is a pure function of DataFrames; nothing collects rows to the
driver. Reads and writes happen in :mod:`cardwatch.plans`.
"""
