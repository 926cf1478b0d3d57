"""statframe: statistical computing on Spark DataFrames.

Text-line scanning and counting, coefficient-vector export, matrix algebra on
cell and row tables, density scoring, and reproducible per-key Markov chain
Monte Carlo sampling, all expressed as DataFrame plans that Catalyst can
optimise and that scale with the number of keys and rows.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers (samplers, formatters, scanners) are
# shipped by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
