"""Reference SQL (DuckDB) for the labelled-corpus jobs, over views `labeled_texts` and `stopword_lists`."""

from __future__ import annotations

from litmine.plans.sql_fragments import WS_CLASS, clean_sql, stop_words_cte, tokens_sql

_CODES = "('ONCO', 'CARD', 'NEUR', 'IMMU', 'META', 'INFX')"

_AUDIT = f"""
aud AS (
  SELECT rec_id, code, text,
         nullif(upper(regexp_replace(code, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')), '') AS code_norm
  FROM records),
audit AS (
  SELECT rec_id, code_norm, text,
         CASE WHEN text IS NULL THEN 'null_text'
              WHEN regexp_full_match(text, '{WS_CLASS}*') THEN 'blank_text'
              WHEN code_norm IS NULL THEN 'null_code'
              WHEN code_norm NOT IN {_CODES} THEN 'unknown_code'
              ELSE 'ok' END AS status
  FROM aud)
"""

CLEAN_TEXT_SQL = f"SELECT rec_id, {clean_sql('text')} AS text FROM labeled_texts"

TOKENIZE_SQL = f"SELECT rec_id, {tokens_sql(clean_sql('text'))} AS tokens FROM labeled_texts WHERE text IS NOT NULL"

LOAD_STOPWORDS_SQL = rf"""
SELECT DISTINCT list_name, lower(w) AS word FROM (
  SELECT list_name, unnest(string_split_regex(regexp_replace(line, '^[\x00-\x20]*\|', ''), '{WS_CLASS}+')) AS w
  FROM stopword_lists) WHERE w <> ''
"""

MERGE_STOPWORDS_SQL = f"WITH {stop_words_cte('lab_extra')} SELECT DISTINCT word FROM stop"

REMOVE_STOPWORDS_SQL = f"""
WITH {stop_words_cte('lab_extra')}, sl AS (SELECT list(word) AS words FROM stop)
SELECT rec_id, list_filter({tokens_sql(clean_sql('text'))}, lambda t: NOT list_contains(sl.words, t)) AS tokens
FROM labeled_texts, sl WHERE text IS NOT NULL
"""

LOAD_CORPUS_CSV_SQL = f"SELECT rec_id AS doc_id, code, {clean_sql('text')} AS text FROM labeled_texts WHERE text IS NOT NULL"

CSV_RECORD_AUDIT_SQL = f"WITH records AS (SELECT * FROM labeled_texts), {_AUDIT} SELECT rec_id, code_norm, status FROM audit"


def _vocab_on(docs: str, min_df: float, max_df: float, size: int) -> str:
    return f"""
n AS (SELECT count(*) AS n_docs FROM {docs}),
stats AS (SELECT term, count(*) AS tf, count(DISTINCT doc_id) AS df FROM kept WHERE doc_id IN (SELECT doc_id FROM {docs}) GROUP BY term),
kept_terms AS (SELECT stats.* FROM stats, n
  WHERE df >= (CASE WHEN {min_df} >= 1 THEN {min_df}::DOUBLE ELSE {min_df} * n.n_docs END)
    AND df <= (CASE WHEN {max_df} >= 1 THEN {max_df}::DOUBLE ELSE {max_df} * n.n_docs END)),
vocab AS (SELECT CAST(rn AS INTEGER) AS term_id, term, tf, df FROM (
  SELECT term, tf, df, row_number() OVER (ORDER BY tf DESC, term) - 1 AS rn FROM kept_terms) WHERE rn < {size})
"""


PREPROCESS_CORPUS_SQL = f"""
WITH {stop_words_cte('lab_extra')},
docs AS (SELECT rec_id AS doc_id, text FROM labeled_texts WHERE text IS NOT NULL),
raw AS (SELECT doc_id, unnest({tokens_sql(clean_sql('text'))}) AS term FROM docs),
kept AS (SELECT doc_id, term FROM raw WHERE term NOT IN (SELECT word FROM stop)),
{_vocab_on('docs', 2, 0.9, 2000)}
SELECT k.doc_id, v.term_id, v.term, count(*) AS n FROM kept k JOIN vocab v USING (term) GROUP BY k.doc_id, v.term_id, v.term
"""

_HELD_OUT = "SELECT doc_id, label FROM ok WHERE doc_id % 5 = 0"


def classifier_sql(records: str = "SELECT rec_id, code, text FROM labeled_texts", targets: str = _HELD_OUT) -> str:
    """CTEs ending in `preds(rec_id, label, prediction)` for records (rec_id, code, text).

    The model trains on usable records with doc_id % 5 <> 0 and scores `targets` (doc_id, label).
    """
    return f"""
{stop_words_cte('lab_extra')}, records AS ({records}), {_AUDIT},
ok AS (SELECT rec_id AS doc_id, code_norm AS label, text FROM audit WHERE status = 'ok'),
raw_all AS (SELECT rec_id AS doc_id, unnest({tokens_sql(clean_sql('text'))}) AS term FROM records WHERE text IS NOT NULL),
kept_all AS (SELECT doc_id, term FROM raw_all WHERE term NOT IN (SELECT word FROM stop)),
kept AS (SELECT doc_id, term FROM kept_all WHERE doc_id IN (SELECT doc_id FROM ok)),
train AS (SELECT * FROM ok WHERE doc_id % 5 <> 0),
test AS ({targets}),
{_vocab_on('train', 2, 0.9, 2000)},
vsize AS (SELECT count(*) AS v FROM vocab),
labels AS (SELECT label, count(*) AS n_c FROM train GROUP BY label),
ctot AS (SELECT count(*) AS c, sum(n_c) AS n FROM labels),
cw AS (SELECT t.label, v.term_id, count(*) AS cnt FROM kept k JOIN train t USING (doc_id) JOIN vocab v USING (term) GROUP BY 1, 2),
total AS (SELECT l.label, coalesce(sum(cw.cnt), 0) AS total FROM labels l LEFT JOIN cw USING (label) GROUP BY l.label),
prior AS (SELECT label, ln(n_c + 1) - ln(ctot.n + ctot.c) AS log_prior FROM labels, ctot),
theta AS (
  SELECT l.label, v.term_id, v.term, ln(coalesce(cw.cnt, 0) + 1) - ln(total.total + vsize.v) AS log_theta
  FROM labels l CROSS JOIN vocab v CROSS JOIN vsize JOIN total USING (label)
  LEFT JOIN cw ON cw.label = l.label AND cw.term_id = v.term_id),
dcount AS (SELECT k.doc_id, v.term_id, count(*) AS n FROM kept_all k JOIN test USING (doc_id) JOIN vocab v USING (term) GROUP BY 1, 2),
score AS (
  SELECT t.doc_id, p.label AS cand, p.log_prior + coalesce(sum(d.n * th.log_theta), 0) AS s
  FROM test t CROSS JOIN prior p
  LEFT JOIN dcount d ON d.doc_id = t.doc_id
  LEFT JOIN theta th ON th.label = p.label AND th.term_id = d.term_id
  GROUP BY t.doc_id, p.label, p.log_prior),
best AS (SELECT doc_id, cand AS prediction FROM (
  SELECT doc_id, cand, row_number() OVER (PARTITION BY doc_id ORDER BY s DESC, cand) AS r FROM score) WHERE r = 1),
preds AS (SELECT t.doc_id AS rec_id, t.label, b.prediction FROM test t JOIN best b USING (doc_id))
"""


_CLASSIFIER = classifier_sql()

CLASSIFY_DOCUMENTS_SQL = f"WITH {_CLASSIFIER} SELECT rec_id, label, prediction FROM preds"

CLASSIFIER_METRICS_SQL = f"""
WITH {_CLASSIFIER},
labs AS (SELECT label FROM preds UNION SELECT prediction FROM preds),
m AS (
  SELECT l.label,
         (SELECT count(*) FROM preds p WHERE p.label = l.label) AS n_test,
         (SELECT count(*) FROM preds p WHERE p.prediction = l.label) AS n_predicted,
         (SELECT count(*) FROM preds p WHERE p.label = l.label AND p.prediction = l.label) AS n_correct
  FROM labs l),
pr AS (SELECT *, CASE WHEN n_predicted > 0 THEN n_correct / n_predicted END AS precision,
                 CASE WHEN n_test > 0 THEN n_correct / n_test END AS recall FROM m)
SELECT label, n_test, n_predicted, n_correct, precision, recall,
       CASE WHEN precision IS NULL OR recall IS NULL THEN NULL
            WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pr
"""

NAIVE_BAYES_PARAMETERS_SQL = f"""
WITH {_CLASSIFIER}
SELECT th.label, th.term, p.log_prior, th.log_theta FROM theta th JOIN prior p USING (label)
"""
