"""cohortlens: survey screening, segmentation and longitudinal analytics on Spark.

Operators take and return DataFrames.  Fits reduce the data to small model
tables (a few rows per segment); applying a model is a projection.  Jobs in
``cohortlens.plans`` compose the operators over a folder of Parquet tables.
"""

from cohortlens.spec import SurveySpec, Thresholds, DEFAULT_SPEC, DEFAULT_THRESHOLDS

__all__ = ["SurveySpec", "Thresholds", "DEFAULT_SPEC", "DEFAULT_THRESHOLDS"]
