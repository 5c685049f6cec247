"""methylframe: whole-genome bisulfite sequencing analytics on Spark DataFrames.

Every stage of a methylation cohort run -- sample sheets, genome, reads,
alignments, genotype calls, bedMethyl sites, signal tracks and QC -- is a
DataFrame covering the whole cohort, and every operator is a
``DataFrame -> DataFrame`` function that Catalyst can optimise end to end.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's own functions (Arrow UDFs, data sources) to executors by
# value, so executors need pyspark, pandas and pyarrow but not this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
