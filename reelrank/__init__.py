"""reelrank: a movie-rating recommender built as Spark DataFrame jobs.

Functions of this package that run inside Python workers (the top-k scorer given
to ``mapInPandas`` and the batched solver in a pandas UDF) are shipped to the
workers by value, so executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
