"""Reference SQL (DuckDB) for the article jobs, over a view `article_lines`.

Each constant states in plain SQL what the job of the same name returns; the
tests run both and compare.
"""

from __future__ import annotations

from litmine.plans.sql_fragments import clean_sql, stop_words_cte, tokens_sql

_DOCS = f"""
d AS (SELECT DISTINCT file, line_no, line FROM article_lines),
a AS (SELECT file, string_agg(line, ' ' ORDER BY line_no) AS text FROM d GROUP BY file),
s AS (SELECT file, string_split(text, '====')[3] AS section FROM a),
corpus AS (SELECT file AS doc_id, {clean_sql('section')} AS text FROM s WHERE section IS NOT NULL),
n AS (SELECT count(*) AS n_docs FROM corpus)
"""

_TOKENS = f"""
{stop_words_cte()},
raw AS (SELECT doc_id, unnest({tokens_sql('text')}) AS term FROM corpus),
kept AS (SELECT doc_id, term FROM raw WHERE term NOT IN (SELECT word FROM stop)),
stats AS (SELECT term, count(*) AS tf, count(DISTINCT doc_id) AS df FROM kept GROUP BY term)
"""


def _vocab(min_df: float = 5, max_df: float = 0.8, vocab_size: int | None = 10000) -> str:
    lo = f"(CASE WHEN {min_df} >= 1 THEN {min_df}::DOUBLE ELSE {min_df} * n.n_docs END)"
    hi = f"(CASE WHEN {max_df} >= 1 THEN {max_df}::DOUBLE ELSE {max_df} * n.n_docs END)"
    cap = f"WHERE rn < {vocab_size}" if vocab_size else ""
    return f"""
kept_terms AS (SELECT stats.* FROM stats, n WHERE df >= {lo} AND df <= {hi}),
ranked AS (SELECT term, tf, df, row_number() OVER (ORDER BY tf DESC, term) - 1 AS rn FROM kept_terms),
vocab AS (SELECT CAST(rn AS INTEGER) AS term_id, term, tf, df FROM ranked {cap})
"""


_VECTORS = """
vectors AS (SELECT k.doc_id, v.term_id, count(*) AS n FROM kept k JOIN vocab v USING (term) GROUP BY k.doc_id, v.term_id)
"""

ASSEMBLE_DOCUMENTS_SQL = f"WITH {_DOCS} SELECT file, text FROM a"

EXTRACT_SECTION_SQL = f"WITH {_DOCS} SELECT file, section FROM s"

DROP_MISSING_DOCS_SQL = f"WITH {_DOCS} SELECT file, section AS text FROM s WHERE section IS NOT NULL"

LOAD_CORPUS_SQL = f"WITH {_DOCS} SELECT doc_id, text FROM corpus"

SELECT_ARTICLES_BY_GLOB_SQL = (
    f"WITH {_DOCS} SELECT doc_id, text FROM corpus "
    r"WHERE regexp_full_match(doc_id, 's3a://oa-corpus-landing/oa_comm/M-R/Mol_Cell_Rep[^/]*/[^/]*\.txt')"
)

INDEX_DOCUMENTS_SQL = (
    f"WITH {_DOCS} SELECT row_number() OVER (ORDER BY doc_id) - 1 AS doc_index, doc_id, text FROM corpus"
)

SCAN_LINE_DOCUMENTS_SQL = f"""
WITH d AS (SELECT DISTINCT file, line_no, line FROM article_lines)
SELECT file, line_no, {clean_sql('line')} AS text FROM d
"""

TERM_STATS_SQL = f"WITH {_DOCS}, {_TOKENS} SELECT term, tf, df FROM stats"

FILTER_BY_DOC_FREQ_SQL = f"WITH {_DOCS}, {_TOKENS}, {_vocab()} SELECT term, tf, df FROM kept_terms"

BUILD_VOCABULARY_SQL = f"WITH {_DOCS}, {_TOKENS}, {_vocab()} SELECT term_id, term, tf, df FROM vocab"

FULL_VOCABULARY_SQL = f"WITH {_DOCS}, {_TOKENS}, {_vocab(vocab_size=None)} SELECT term_id, term, tf, df FROM vocab"

COUNT_VECTORS_SQL = f"WITH {_DOCS}, {_TOKENS}, {_vocab()}, {_VECTORS} SELECT doc_id, term_id, n FROM vectors"

CORPUS_SUMMARY_SQL = f"""
WITH {_DOCS}, {_TOKENS}, {_vocab()}, {_VECTORS}
SELECT (SELECT n_docs FROM n) AS n_docs, (SELECT CAST(count(*) AS INTEGER) FROM vocab) AS vocab_size,
       (SELECT count(*) FROM vectors) AS n_nonzero, (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM vectors) AS n_tokens
"""

PRUNED_TERMS_SQL = f"""
WITH {_DOCS}, {_TOKENS}, {_vocab()}
SELECT s.term, s.tf, s.df,
       CASE WHEN s.df < (CASE WHEN 5 >= 1 THEN 5::DOUBLE ELSE 5 * n.n_docs END) THEN 'too_rare'
            WHEN s.df > (CASE WHEN 0.8 >= 1 THEN 0.8::DOUBLE ELSE 0.8 * n.n_docs END) THEN 'too_common'
            ELSE 'over_cap' END AS reason
FROM stats s, n WHERE s.term NOT IN (SELECT term FROM vocab)
"""

DOC_TOKEN_COUNTS_SQL = f"""
WITH {_DOCS}, {_TOKENS}, {_vocab()}, {_VECTORS},
raw_n AS (SELECT doc_id, count(*) AS n_raw FROM raw GROUP BY doc_id),
kept_n AS (SELECT doc_id, count(*) AS n_kept FROM kept GROUP BY doc_id),
voc_n AS (SELECT doc_id, sum(n) AS n_vocab, count(*) AS n_distinct FROM vectors GROUP BY doc_id)
SELECT c.doc_id, coalesce(r.n_raw, 0) AS n_raw, coalesce(k.n_kept, 0) AS n_kept,
       CAST(coalesce(v.n_vocab, 0) AS BIGINT) AS n_vocab, coalesce(v.n_distinct, 0) AS n_distinct
FROM corpus c LEFT JOIN raw_n r USING (doc_id) LEFT JOIN kept_n k USING (doc_id) LEFT JOIN voc_n v USING (doc_id)
"""

ARTICLE_SECTION_AUDIT_SQL = f"""
WITH {_DOCS},
counts AS (SELECT file, count(DISTINCT line_no) AS n_lines, count(*) AS n_rows FROM article_lines GROUP BY file),
marks AS (SELECT a.file, CAST((length(a.text) - length(replace(a.text, '====', ''))) / 4 AS INTEGER) AS n_markers,
                 s.section FROM a JOIN s USING (file))
SELECT c.file, c.n_lines, c.n_rows - c.n_lines AS n_repeated, m.n_markers,
       CASE WHEN m.n_markers < 2 THEN 'no_body'
            WHEN regexp_full_match(m.section, '[ \\t\\n\\x0B\\f\\r]*') THEN 'empty_body'
            WHEN m.n_markers > 3 THEN 'extra_markers' ELSE 'ok' END AS status
FROM counts c JOIN marks m USING (file)
"""

EXPORT_CORPUS_VECTORS_SQL = f"""
WITH {_DOCS}, {_TOKENS}, {_vocab()}, {_VECTORS},
idx AS (SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS doc_index FROM corpus)
SELECT i.doc_index, v.term_id, v.n FROM vectors v JOIN idx i USING (doc_id)
"""
