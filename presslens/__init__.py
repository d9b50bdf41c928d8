"""News-credibility analytics on Apache Spark.

``functions``  column expressions: cleaning, tokens, readability, labels, vectors
``sources``    readers for tables and raw input files, and job output directories
``operators``  reusable DataFrame transformations
``models``     classifiers and model persistence
``jobs``       batch entry points that take input and output paths
``streaming``  streaming counterparts of the batch jobs
``plans``      named analyses over a directory of tables, each a function of (spark, data_dir)
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
