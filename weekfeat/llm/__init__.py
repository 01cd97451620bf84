"""Operators that turn a web-scale text corpus into training data for a language model.

Nothing else in the library depends on this package. Its task functions are pickled by value, so executors need
numpy, pyarrow, pyahocorasick and tiktoken installed, but not the library itself.
"""

from pyspark import cloudpickle

import weekfeat

cloudpickle.register_pickle_by_value(weekfeat)
