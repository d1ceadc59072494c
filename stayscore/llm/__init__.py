"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. All operators follow these conventions:

* Null text is treated as an empty string, and invalid UTF-8 bytes are treated as U+FFFD.
* Texts are processed whole. Task memory scales with the longest text, not with partition size.
* A null id is a valid id and sorts last. Rows with the same id and text are duplicates of one document; rows that
  share only the id are distinct documents.
* Empty input produces an empty result with the usual schema.
* Extra columns may have any name. Reporting operators drop them, while operators that filter or rewrite documents
  pass them through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors. Functions and classes that run in
# tasks must therefore not depend on the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
