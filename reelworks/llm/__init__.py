"""Text preprocessing for language model training: scoring, filtering, deduplication, archiving and packing.

A documents DataFrame has the columns ``doc_id`` and ``text``. Unless an operator states otherwise:

* null text is treated as empty, and text is never truncated;
* a null ID is a valid ID, and rows with the same ID but different texts are distinct documents;
* extra columns are ignored regardless of name;
* empty input produces an empty result.

Toxicity, SimHash, decontamination and packing process a very long text in chunks and need a few times its size in
memory. The other Python-based operators process it all at once and need up to forty times its size.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need NumPy and Arrow installed, but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
