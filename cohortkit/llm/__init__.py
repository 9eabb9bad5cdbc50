"""Preparing text, conversations and embeddings for training language models.

Each module holds one operator as functions from DataFrames to DataFrames;
``queries`` applies them to the tables of a folder. Python functions of this
package that run inside tasks travel with the task, so executors need its
third-party libraries but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
