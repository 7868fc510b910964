"""Reference SQL (DuckDB) for the listing jobs, over views `article_manifest` and `article_lines`."""

from __future__ import annotations

from litmine.plans.article_sql import _DOCS, _TOKENS, _vocab, _VECTORS

LATEST_ARTICLE_VERSIONS_SQL = """
SELECT accession, file, journal, license, updated_at, listed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY accession
                               ORDER BY updated_at DESC NULLS LAST, listed_at DESC, file) AS r
  FROM (SELECT DISTINCT accession, file, journal, license, updated_at, listed_at FROM article_manifest
        WHERE accession IS NOT NULL)) WHERE r = 1
"""

UPSERT_ARTICLE_CORPUS_SQL = f"""
WITH {_DOCS},
cand AS (SELECT DISTINCT m.accession, m.file, m.updated_at, m.listed_at FROM article_manifest m
         WHERE m.accession IS NOT NULL AND m.file IN (SELECT doc_id FROM corpus))
SELECT accession, file, updated_at, text FROM (
  SELECT c.*, corpus.text, row_number() OVER (PARTITION BY accession
                                ORDER BY updated_at DESC NULLS LAST, listed_at DESC, file) AS r
  FROM cand c JOIN corpus ON corpus.doc_id = c.file) WHERE r = 1
"""

TOP_TERMS_BY_JOURNAL_SQL = f"""
WITH {_DOCS}, {_TOKENS}, {_vocab()}, {_VECTORS},
j AS (SELECT DISTINCT file, journal FROM article_manifest WHERE journal IS NOT NULL),
pt AS (SELECT j.journal, v.term_id, sum(v.n) AS n FROM vectors v JOIN j ON j.file = v.doc_id GROUP BY 1, 2),
named AS (SELECT pt.journal, vocab.term, pt.n, pt.n / sum(pt.n) OVER (PARTITION BY pt.journal) AS share,
                 row_number() OVER (PARTITION BY pt.journal ORDER BY pt.n DESC, vocab.term) AS rank
          FROM pt JOIN vocab USING (term_id))
SELECT journal, CAST(rank AS INTEGER) AS rank, term, CAST(n AS BIGINT) AS n, share FROM named WHERE rank <= 10
"""
