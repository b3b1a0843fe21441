"""End-to-end jobs.  Each public function of the form ``name(spark, folder)``
reads the job's tables from ``folder`` and returns the result DataFrame; the
building blocks with parameters (model id, cluster, top n) sit beside them."""
