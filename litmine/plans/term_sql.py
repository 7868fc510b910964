"""Reference SQL (DuckDB) for the jobs that explore terms, over a view `article_lines`."""

from __future__ import annotations

from litmine.plans.article_sql import _DOCS, _TOKENS, _VECTORS, _vocab
from litmine.plans.sql_fragments import clean_sql, stop_words_cte, tokens_sql

RELATED_TERMS_SQL = f"""
WITH {_DOCS}, {_TOKENS}, {_vocab()}, {_VECTORS},
pairs AS (SELECT a.term_id AS own, b.term_id AS other, count(*) AS n_both
          FROM vectors a JOIN vectors b ON a.doc_id = b.doc_id AND a.term_id <> b.term_id GROUP BY 1, 2),
named AS (SELECT v.term, o.term AS related_term, n_both, n_both / (v.df + o.df - n_both) AS overlap
          FROM pairs JOIN vocab v ON v.term_id = own JOIN vocab o ON o.term_id = other)
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY overlap DESC, related_term) AS INTEGER) AS rank,
       related_term, n_both, overlap
FROM named QUALIFY rank <= 10
"""

MULTIWORD_TERMS_SQL = f"""
WITH {_DOCS}, {stop_words_cte()},
cut AS (SELECT file, {tokens_sql(clean_sql('section', gap=' . '))} AS words FROM s WHERE section IS NOT NULL),
tokens AS (SELECT file, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM cut),
usable AS (SELECT * FROM tokens WHERE regexp_matches(word, '\\p{{L}}') AND word NOT IN (SELECT word FROM stop)),
next AS (SELECT file, i, unnest([2, 3, 4, 5]) AS n_words, list(word) OVER w AS words, list(i) OVER w AS places
         FROM usable WINDOW w AS (PARTITION BY file ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)),
phrases AS (SELECT file, array_to_string(words[1:n_words], ' ') AS term, n_words FROM next
            WHERE len(words) >= n_words AND places[n_words] = i + n_words - 1),
candidates AS (SELECT term, n_words, count(*) AS tf, count(DISTINCT file) AS df FROM phrases GROUP BY term, n_words
               HAVING df >= 5 AND df <= 0.8 * (SELECT n_docs FROM n)),
around AS (SELECT c.term, avg(l.tf) AS m FROM candidates c JOIN candidates l
           ON l.n_words > c.n_words AND contains(' ' || l.term || ' ', ' ' || c.term || ' ') GROUP BY c.term)
SELECT term, CAST(n_words AS INTEGER) AS n_words, tf, df, log2(n_words) * (tf - coalesce(m, 0)) AS c_value
FROM candidates LEFT JOIN around USING (term)
"""
