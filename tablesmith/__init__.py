"""tablesmith: repeatable cleaning and reshaping of large text tables on Spark.

A table is a DataFrame of nullable text columns plus an explicit order column.
Operators are plain ``DataFrame -> DataFrame`` functions (``tablesmith.operators``),
recipes chain them (``tablesmith.plans.recipe``), and ``tablesmith.sources`` reads
and writes ordered CSV, tab-separated and JSON-lines text.
"""

REGISTER_COLUMNS = ["Nr", "Insegna", "Comune", "Tipo", "Frazione", "Civico", "Indirizzo"]

# Functions handed to Spark (pandas UDFs, applyInPandas) are shipped to the Python
# workers by value, so executors run them without the package being installed there.
import sys as _sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
