"""Reference SQL for the topic analytics with default parameters (see sql_common)."""

from callsight.operators.sql_common import (
    AS_OF, COMPANY, SECTOR, TOPIC, midnight_ge, name_of, num, quarter_of, with_ctes,
)

_COMPANY_CALLS = f"(SELECT DISTINCT docid FROM company_documents co WHERE uri = {COMPANY})"

TOPIC_IMPORTANCE_OVER_TIME_SQL = with_ctes() + f"""SELECT d.title, CAST(d.docdatetime AS DATE) AS date, dt.name, avg(dt.score) AS score
FROM {_COMPANY_CALLS} c
JOIN docs d ON d.docid = c.docid
JOIN doc_topics dt ON dt.docid = d.docid AND dt.name = {TOPIC}
WHERE d.docdatetime >= {AS_OF} - INTERVAL 1600 DAY
GROUP BY d.title, CAST(d.docdatetime AS DATE), dt.name"""

_SECTOR_PAIRS = f"""sp AS (
    SELECT DISTINCT docid, uri FROM company_documents co
    WHERE uri IN (SELECT uri FROM company_profiles WHERE vgi_sector_3 = {SECTOR})
)"""


def _recent_rows(days: int, extra: str = "") -> str:
    return f"""SELECT p.uri, CAST(d.docdatetime AS DATE) AS date, dt.name, dt.score
    FROM sp p JOIN docs d ON d.docid = p.docid JOIN doc_topics dt ON dt.docid = d.docid
    WHERE {midnight_ge('d.docdatetime', days)} {extra}"""


TRENDING_TOPICS_SQL = with_ctes(
    _SECTOR_PAIRS,
    f"r AS ({_recent_rows(360)})",
    "daily AS (SELECT name, date, count(*) AS c FROM r GROUP BY name, date)",
) + "SELECT name, avg(c) AS topic_frequency FROM daily GROUP BY name"

ALL_SECTOR_TRENDING_TOPICS_SQL = with_ctes(
    """sec AS (SELECT DISTINCT uri, vgi_sector_3 AS sector FROM company_profiles WHERE vgi_sector_3 IS NOT NULL)""",
    f"""r AS (
    SELECT s.sector, CAST(d.docdatetime AS DATE) AS date, dt.name
    FROM (SELECT DISTINCT docid, uri FROM company_documents co WHERE uri IS NOT NULL) p
    JOIN sec s ON s.uri = p.uri
    JOIN docs d ON d.docid = p.docid JOIN doc_topics dt ON dt.docid = d.docid
    WHERE {midnight_ge('d.docdatetime', 360)})""",
    "daily AS (SELECT sector, name, date, count(*) AS c FROM r GROUP BY sector, name, date)",
) + "SELECT sector, name, avg(c) AS topic_frequency FROM daily GROUP BY sector, name"

TOPIC_CHANGE_SQL = with_ctes(
    _SECTOR_PAIRS,
    f"r100 AS ({_recent_rows(100)})",
    f"rn AS ({_recent_rows(360)})",
    "f100 AS (SELECT name, avg(c) AS f FROM (SELECT name, date, count(*) AS c FROM r100 GROUP BY name, date) GROUP BY name)",
    "fn AS (SELECT name, avg(c) AS f FROM (SELECT name, date, count(*) AS c FROM rn GROUP BY name, date) GROUP BY name)",
) + "SELECT a.name, a.f AS freq_recent, b.f AS freq_window FROM f100 a JOIN fn b ON a.name = b.name"

TOPIC_FREQUENCY_OVER_TIME_SQL = with_ctes(
    _SECTOR_PAIRS,
    f"r AS ({_recent_rows(1600, 'AND dt.name = ' + TOPIC)})",
    "base AS (SELECT uri, date, strftime(date, '%Y-%m') AS ym, count(*) AS c FROM r GROUP BY uri, date)",
    "leaders AS (SELECT uri FROM (SELECT uri, avg(c) AS m FROM base GROUP BY uri) ORDER BY m DESC, uri LIMIT 3)",
) + f"""SELECT 'sector' AS series, CAST(NULL AS VARCHAR) AS uri, CAST(NULL AS VARCHAR) AS name, ym AS year_month, avg(c) AS topic_frequency
FROM base GROUP BY ym
UNION ALL
SELECT 'company', uri, {name_of('uri')}, ym, avg(c) FROM base WHERE uri IN (SELECT uri FROM leaders) GROUP BY uri, ym"""

SECTOR_TOP_TOPICS_BY_SCORE_SQL = with_ctes(
    _SECTOR_PAIRS,
    f"r AS ({_recent_rows(700)})",
    "per AS (SELECT name, avg(score) AS score FROM r GROUP BY name HAVING avg(score) IS NOT NULL)",
) + "SELECT name, score, CAST(rank AS INTEGER) AS rank FROM (SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC, name) AS rank FROM per) WHERE rank <= 20"

TOPIC_VALUE_COUNTS_SQL = """SELECT name, count(*) AS n, count(DISTINCT docid) AS n_calls,
    count(*) / (SELECT count(*) FROM doc_topics) AS share
FROM doc_topics GROUP BY name"""

SENTENCE_TOPIC_SPANS_SQL = """WITH s AS (SELECT DISTINCT docid, sectionid, sentenceid FROM sentences),
m AS (
    SELECT s.docid, s.sectionid, s.sentenceid, t.name AS topic, t.score
    FROM s LEFT JOIN doc_topics t
      ON t.docid = s.docid AND s.sentenceid >= t.startsentenceid AND s.sentenceid <= t.endsentenceid
)
SELECT docid, sectionid, sentenceid, topic, max(score) AS topic_score FROM m GROUP BY docid, sectionid, sentenceid, topic"""

TOPIC_SECTION_SCORE_SIDE_BY_SIDE_SQL = with_ctes(
    f"""r AS (
    SELECT p.type, t.name, t.score
    FROM sections p
    JOIN {_COMPANY_CALLS} c ON c.docid = p.docid
    JOIN sentences s ON s.docid = p.docid AND s.startoffset = p.startoffsetmillis
    JOIN doc_topics t ON s.sentenceid >= t.startsentenceid AND s.sentenceid <= t.endsentenceid)""",
) + """SELECT name AS topic_name,
    avg(CASE WHEN type IN ('Q', 'A') THEN score END) AS qa_score,
    avg(CASE WHEN type = 'MD' THEN score END) AS md_score
FROM r GROUP BY name"""

TOPIC_SENTENCE_SENTIMENT_SQL = with_ctes(
    f"""r AS (
    SELECT d.docdatetime, t.startsentenceid, {num('sc.score')} AS v
    FROM docs d
    JOIN doc_topics t ON t.docid = d.docid AND t.name = {TOPIC}
    JOIN sentence_scores sc ON sc.sentenceid = t.startsentenceid AND sc.scoretype = 'sentence-sentiment')""",
) + "SELECT docdatetime, startsentenceid, avg(v) AS sentencescore FROM r GROUP BY docdatetime, startsentenceid"


SECTOR_TOPIC_SHARE_SHIFT_SQL = with_ctes(
    """cs AS (SELECT DISTINCT co.docid, p.vgi_sector_3 AS sector FROM company_documents co
    JOIN company_profiles p ON p.uri = co.uri WHERE p.vgi_sector_3 IS NOT NULL)""",
    "dd AS (SELECT DISTINCT docid, CAST(date_trunc('quarter', CAST(docdatetime AS DATE)) AS DATE) AS q FROM docs WHERE docdatetime IS NOT NULL)",
    """counts AS (SELECT cs.sector, dd.q, t.name, count(*) AS n
    FROM cs JOIN dd ON dd.docid = cs.docid JOIN doc_topics t ON t.docid = cs.docid GROUP BY 1, 2, 3)""",
    "shares AS (SELECT *, n / sum(n) OVER (PARTITION BY sector, q) AS share FROM counts)",
) + f"""SELECT a.sector, {quarter_of('a.q')} AS quarter, a.name, a.n, a.share, b.share AS prior_share,
    a.share - b.share AS share_change
FROM shares a LEFT JOIN shares b ON b.sector = a.sector AND b.name = a.name AND b.q = a.q - INTERVAL 1 YEAR"""
