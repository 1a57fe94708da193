"""Jobs over a folder of survey tables.

Every public function here takes ``(spark, data_dir)``, reads the tables it
needs from ``data_dir`` and returns the result DataFrame of one job.
"""
