"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames of texts, chats or links, and
the ready-made job that applies it to the tables of a folder.  Nothing else in
the library imports this package.

Functions that run in Python workers are pickled by value, so executors need
no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
