"""Shared pieces of the reference SQL (DuckDB dialect) used to check the jobs.

DuckDB's regular expressions have no look-around, so cleaning there first cuts
the text into runs of word and non-word characters, turns every run of one or
two letters into a full stop, and then replaces punctuation and four-digit
runs with their trailing whitespace by one space.
"""

from __future__ import annotations

# Spark's built-in English stop-word list, 181 words, in its own order.
BUILTIN_STOP_WORDS_VALUES = """('i'), ('me'), ('my'), ('myself'), ('we'), ('our'), ('ours'), ('ourselves'), ('you'), ('your'), ('yours'), ('yourself'), ('yourselves'), ('he'), ('him'), ('his'), ('himself'), ('she'), ('her'), ('hers'), ('herself'), ('it'), ('its'), ('itself'), ('they'), ('them'), ('their'), ('theirs'), ('themselves'), ('what'), ('which'), ('who'), ('whom'), ('this'), ('that'), ('these'), ('those'), ('am'), ('is'), ('are'), ('was'), ('were'), ('be'), ('been'), ('being'), ('have'), ('has'), ('had'), ('having'), ('do'), ('does'), ('did'), ('doing'), ('a'), ('an'), ('the'), ('and'), ('but'), ('if'), ('or'), ('because'), ('as'), ('until'), ('while'), ('of'), ('at'), ('by'), ('for'), ('with'), ('about'), ('against'), ('between'), ('into'), ('through'), ('during'), ('before'), ('after'), ('above'), ('below'), ('to'), ('from'), ('up'), ('down'), ('in'), ('out'), ('on'), ('off'), ('over'), ('under'), ('again'), ('further'), ('then'), ('once'), ('here'), ('there'), ('when'), ('where'), ('why'), ('how'), ('all'), ('any'), ('both'), ('each'), ('few'), ('more'), ('most'), ('other'), ('some'), ('such'), ('no'), ('nor'), ('not'), ('only'), ('own'), ('same'), ('so'), ('than'), ('too'), ('very'), ('s'), ('t'), ('can'), ('will'), ('just'), ('don'), ('should'), ('now'), ('i''ll'), ('you''ll'), ('he''ll'), ('she''ll'), ('we''ll'), ('they''ll'), ('i''d'), ('you''d'), ('he''d'), ('she''d'), ('we''d'), ('they''d'), ('i''m'), ('you''re'), ('he''s'), ('she''s'), ('it''s'), ('we''re'), ('they''re'), ('i''ve'), ('we''ve'), ('you''ve'), ('they''ve'), ('isn''t'), ('aren''t'), ('wasn''t'), ('weren''t'), ('haven''t'), ('hasn''t'), ('hadn''t'), ('don''t'), ('doesn''t'), ('didn''t'), ('won''t'), ('wouldn''t'), ('shan''t'), ('shouldn''t'), ('mustn''t'), ('can''t'), ('couldn''t'), ('cannot'), ('could'), ('here''s'), ('how''s'), ('let''s'), ('ought'), ('that''s'), ('there''s'), ('what''s'), ('when''s'), ('where''s'), ('who''s'), ('why''s'), ('would')"""

WS_CLASS = r"[ \t\n\x0B\f\r]"


def clean_sql(expr: str, gap: str = " ") -> str:
    """SQL for the cleaning of one text expression, with `gap` for all that is removed."""
    runs = r"'[\p{L}\p{Mn}\p{Nd}_]+|[^\p{L}\p{Mn}\p{Nd}_]+'"
    marked = (
        f"array_to_string(list_transform(regexp_extract_all({expr}, {runs}), "
        r"lambda x: CASE WHEN regexp_full_match(x, '\p{L}{1,2}') THEN '.' ELSE x END), '')"
    )
    return rf"regexp_replace({marked}, '(?:[!(),.:;?\\]|\p{{Nd}}{{4}}){WS_CLASS}*', '{gap}', 'g')"


def tokens_sql(expr: str) -> str:
    """SQL for the token list of an already cleaned text expression."""
    return f"list_filter(string_split_regex(lower({expr}), '{WS_CLASS}+'), lambda t: t <> '')"


def stop_words_cte(extra_list: str | None = None) -> str:
    """A CTE `stop(word)`: the built-in list, plus one stored list's words when named."""
    base = f"stop_builtin(word) AS (VALUES {BUILTIN_STOP_WORDS_VALUES})"
    if not extra_list:
        return base + ", stop AS (SELECT DISTINCT word FROM stop_builtin)"
    extra = (
        "stop_extra AS (SELECT DISTINCT lower(w) AS word FROM ("
        f"SELECT unnest(string_split_regex(regexp_replace(line, '^[\\x00-\\x20]*\\|', ''), '{WS_CLASS}+')) AS w "
        f"FROM stopword_lists WHERE list_name = '{extra_list}') WHERE w <> '')"
    )
    return f"{base}, {extra}, stop AS (SELECT word FROM stop_builtin UNION SELECT word FROM stop_extra)"
