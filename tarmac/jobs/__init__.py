"""Entry points: each job takes ``(spark, data_dir)`` and returns a DataFrame.

``reports`` (grouped flight reports), ``profiling`` (audits, distributions,
storage), ``modelling`` (delay prediction), ``streaming`` (file-stream
versions) and ``runs`` (end-to-end flows).  ``python -m tarmac --list``
prints them all.
"""
