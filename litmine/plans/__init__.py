"""Whole jobs: each public function takes (spark, data_dir) and returns a DataFrame.

`data_dir` holds the input tables as `<name>.parquet` (article_lines,
article_manifest, labeled_texts, stopword_lists, job_requests).
"""
