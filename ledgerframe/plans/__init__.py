"""End-to-end jobs: each public function takes ``(spark, source_dir)`` and returns a DataFrame."""
