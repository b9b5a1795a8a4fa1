"""Named jobs and reports.  Each public function takes ``(spark, input_dir)`` (plus optional
keyword parameters) and returns a lazy DataFrame; jobs that store tables say so."""
