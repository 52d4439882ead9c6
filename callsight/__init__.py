"""callsight: analytics over annotated earnings-call transcripts, on Spark.

Every analytic is a function from catalog tables to a lazy DataFrame.
Reference dates are explicit arguments, nothing is collected inside the
library, and results are long-form tables ready for any charting tool.
"""

__version__ = "0.1.0"
