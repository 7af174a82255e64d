"""Training corpus preparation: filtering, deduplication, scoring, mixing and packing.

Every operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns, and processes
each text in full. Unless an operator documents otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD;
- words are delimited by ASCII whitespace;
- ids need not be unique, and null is a valid id that sorts last;
- other columns are ignored or passed through, regardless of their names;
- empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
