"""Operators that prepare text corpora for training language models.

Every operator takes a ``docs`` DataFrame with the columns ``doc_id`` and ``text``
(and, where its docstring says so, ``source``). Other columns are ignored or passed
through; they can have any name. A null text counts as empty. ``doc_id`` is meant
to be unique; each docstring says what repeated or null ids give.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
