"""reviewlens: review analytics on Spark.

Batch analyses, streaming analyses, text mining and sentiment models over a
business-review service's tables (businesses, reviews, reviewers and the raw
feeds they arrive through), written as DataFrame functions that Catalyst plans
and the cluster executes.
"""

__version__ = "0.2.0"
