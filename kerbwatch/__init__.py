"""Transit telemetry analytics on Spark: punctuality, congestion and feed health."""

import sys

from pyspark import cloudpickle

from kerbwatch.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]

# Pickle executor-side helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
