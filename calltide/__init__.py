"""Sentiment scoring, anomaly detection and incident reporting for contact-centre calls."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so the package does not need to be
# installed on executors, including those added while a job is running.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
