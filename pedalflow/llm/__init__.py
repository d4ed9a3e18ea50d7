"""Preparation of text for language-model training: fingerprints, duplicate removal,
quality rules, archive audits, source mixing, secret scans, language identification and
byte-pair encoding, all as Spark jobs over a table of documents.

Functions of this subpackage that run in Python on executors travel with the
job, so executors need numpy, pyarrow and the few libraries a module names,
but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
