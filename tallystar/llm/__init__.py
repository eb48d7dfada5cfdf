"""Operators that turn a raw corpus into training data for language models.

Documents have the columns ``doc_id``, ``text`` and ``source``; vectors have ``vec_id``, ``embedding`` and ``label``.
Operators that add columns overwrite existing columns of the same name and pass all others through.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pyarrow, regex and tokenizers, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
