"""Preparing a text corpus for training language models: filtering, cleaning and packing.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text``, reads only the columns
that it names, and processes all rows without truncation. ``jobs`` applies each to a data folder.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code with each task, so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
