"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on a DataFrame; ``queries`` applies them to the
``documents``, ``pages``, ``embeddings`` and ``labels`` tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors are sent along with their code, so that a
# cluster needs no installation of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
