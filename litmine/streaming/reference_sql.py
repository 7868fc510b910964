"""Reference SQL (DuckDB) for the final results of the streaming jobs."""

from __future__ import annotations

from litmine.plans.labeled_sql import classifier_sql
from litmine.plans.sql_fragments import WS_CLASS, clean_sql, stop_words_cte, tokens_sql

STREAM_TERM_STATS_SQL = f"""
WITH {stop_words_cte('lab_extra')},
raw AS (SELECT rec_id, unnest({tokens_sql(clean_sql('text'))}) AS term FROM labeled_texts WHERE text IS NOT NULL),
kept AS (SELECT rec_id, term FROM raw WHERE term NOT IN (SELECT word FROM stop))
SELECT term, count(*) AS tf, count(DISTINCT rec_id) AS df FROM kept GROUP BY term
"""

STREAM_TERM_STATS_WINDOWED_SQL = f"""
WITH {stop_words_cte('lab_extra')},
days AS (
  SELECT DISTINCT rec_id, CAST(timezone('UTC', arrived_at) AS DATE) AS day FROM labeled_arrivals
  WHERE arrived_at <= logged_at AND arrived_at >= logged_at - INTERVAL 48 HOURS
),
raw AS (SELECT rec_id, unnest({tokens_sql(clean_sql('text'))}) AS term FROM labeled_texts WHERE text IS NOT NULL),
kept AS (SELECT rec_id, term FROM raw WHERE term NOT IN (SELECT word FROM stop))
SELECT day, term, count(*) AS tf, count(DISTINCT rec_id) AS df FROM kept JOIN days USING (rec_id) GROUP BY day, term
"""

STREAM_DAILY_ARTICLE_COUNTS_SQL = """
SELECT journal, CAST(timezone('UTC', updated_at) AS DATE) AS day,
       count(DISTINCT file) AS n_files, count(DISTINCT accession) AS n_accessions
FROM article_manifest WHERE updated_at IS NOT NULL GROUP BY 1, 2
"""

STREAM_CLASSIFY_TEXTS_SQL = (
    "WITH "
    + classifier_sql(
        targets=f"SELECT rec_id AS doc_id, NULL AS label FROM records WHERE text IS NOT NULL AND NOT regexp_full_match(text, '{WS_CLASS}*')"
    )
    + " SELECT rec_id, prediction FROM preds"
)
