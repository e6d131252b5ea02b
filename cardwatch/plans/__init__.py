"""Jobs: each reads the input tables of one data folder and composes operators.

Job functions take ``(spark, data_dir)`` and return a lazy DataFrame. The
warehouse runs (end-to-end, incremental, restartable) live in
:mod:`cardwatch.plans.warehouse`.
"""
