"""Text corpus preprocessing for language model training.

Each operator takes and returns a DataFrame. Row-wise operators append their columns to the input,
replacing any existing columns with the same names, and never shuffle.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed. Executor-side code imports
# functions by name, because referencing a module would serialize all of it and its imports.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
