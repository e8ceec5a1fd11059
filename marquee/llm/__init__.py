"""Operators that prepare text for training language models.

Each module holds one operator over plain DataFrames: duplicate removal, benchmark
decontamination, toxicity scoring, secret scanning, quotation linking and tokenizing.
``queries`` applies them to the tables of a lake folder.
"""

import sys

from pyspark import cloudpickle

# Functions sent to the executors carry their code, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
