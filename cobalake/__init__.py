"""cobalake: turn mainframe extracts into trustworthy lake tables with Spark.

Sub-packages
------------
sources    framing of binary extracts, text and delimited feeds, lake text tables, store listings
functions  column expressions: EBCDIC text, packed / zoned / binary numerics, legacy dates, masking
operators  DataFrame-to-DataFrame steps: record structuring, decoding, OCCURS, profiling,
           change capture, load audit, copybook catalog
plans      runnable jobs that read a data folder and chain the operators end to end
streaming  incremental versions of the load audit, extract loads and draft totals
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Ship this package's functions to Python workers by value, so executors need no
    # installed copy of it (mapInArrow / applyInPandas bodies live here).
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:  # pragma: no cover - pyspark without cloudpickle registration
    pass
