"""Shared fragments of the reference SQL that states, in plain DuckDB SQL over the raw
tables, what each analytic returns with its default parameters.

The reference SQL is written literally from each definition (product joins included),
independently of the DataFrame code, and the test suite compares the two. The stored table
company_documents (docid, uri) counts as one of the tables.
"""

from __future__ import annotations

# Default parameters, by the same rules as callsight.plans.defaults.
PARAMS = """params AS (
    SELECT
        (SELECT vgi_sector_3 FROM (SELECT vgi_sector_3, count(DISTINCT uri) AS n FROM company_profiles
                                   WHERE vgi_sector_3 IS NOT NULL GROUP BY vgi_sector_3)
         ORDER BY n DESC, vgi_sector_3 LIMIT 1) AS sector,
        (SELECT name FROM (SELECT name, count(*) AS n FROM doc_topics GROUP BY name)
         ORDER BY n DESC, name LIMIT 1) AS topic,
        TIMESTAMP '2025-01-01 00:00:00' AS as_of
)"""

AS_OF = "(SELECT as_of FROM params)"
COMPANY = """(SELECT uri FROM company_documents WHERE uri IS NOT NULL
    GROUP BY uri ORDER BY count(DISTINCT docid) DESC, uri LIMIT 1)"""
SECTOR = "(SELECT sector FROM params)"
TOPIC = "(SELECT topic FROM params)"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join((PARAMS, *ctes)) + "\n"


def num(expr: str) -> str:
    """Trimmed text read as a plain signed decimal with optional exponent, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match(trim({expr}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN CAST(trim({expr}) AS DOUBLE) END)"
    )


def name_of(uri: str) -> str:
    """Display name: segment after 'company', pieces capitalised, each plus a space."""
    seg = f"string_split({uri}, '/')[list_position(string_split({uri}, '/'), 'company') + 1]"
    return (
        f"array_to_string(list_transform(list_filter(string_split({seg}, '_'), lambda x: length(x) > 0), "
        f"lambda x: upper(x[1]) || x[2:] || ' '), '')"
    )


def tail_of(uri: str) -> str:
    return f"replace(regexp_extract({uri}, '[^/]*$'), '_', ' ')"


def title_of(uri: str) -> str:
    """Letter runs capitalised, everything else kept."""
    return (
        f"array_to_string(list_transform(regexp_extract_all({tail_of(uri)}, '(\\p{{L}}+|[^\\p{{L}}]+)'), "
        f"lambda x: CASE WHEN regexp_matches(x, '^\\p{{L}}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')"
    )


def cap_of(uri: str) -> str:
    t = tail_of(uri)
    return f"(upper({t}[1]) || lower({t}[2:]))"


def quarter_of(d: str) -> str:
    return f"(CAST(year({d}) AS VARCHAR) || 'Q' || CAST(quarter({d}) AS VARCHAR))"


def day(ts: str) -> str:
    return f"CAST({ts} AS DATE)"


def midnight_ge(ts: str, days: int) -> str:
    """The call date (as midnight) is at or after as_of - days."""
    return f"CAST(CAST({ts} AS DATE) AS TIMESTAMP) >= {AS_OF} - INTERVAL {int(days)} DAY"


SECTION_MEANS = f"""sm AS (
    SELECT docid, sectionid, avg({num('score')}) AS vader
    FROM sentence_scores
    WHERE modelname = 'vader' AND scoretype = 'sentence-sentiment'
    GROUP BY docid, sectionid
)"""

# Call rows: per (docid, uri, category) the mean over section rows of section means.
CALL_ROWS = f"""{SECTION_MEANS},
srows AS (
    SELECT s.docid, CASE WHEN s.type IN ('Q', 'A') THEN s.type ELSE 'MD' END AS category, sm.vader
    FROM sections s
    LEFT JOIN sm ON sm.docid = s.docid AND sm.sectionid = s.sectionid
    WHERE s.type IN ('Q', 'A') OR s.title IN ('Q&A', 'Management Discussion')
),
ddocs AS (SELECT DISTINCT docid, title, docdatetime FROM docs),
callrows AS (
    SELECT p.docid, p.uri, r.category, d.title, CAST(d.docdatetime AS DATE) AS date, avg(r.vader) AS vader
    FROM (SELECT DISTINCT docid, uri FROM company_documents co WHERE uri IS NOT NULL) p
    JOIN ddocs d ON d.docid = p.docid
    JOIN srows r ON r.docid = p.docid
    GROUP BY p.docid, p.uri, r.category, d.title, d.docdatetime
)"""
