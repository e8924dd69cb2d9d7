"""Document retrieval and question answering as Spark jobs.

Splits files into overlapping passages, embeds them into a vector index, and uses that index to
answer questions in batch or streaming mode.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
