"""Reference SQL for keyword and label trends with default parameters (see sql_common)."""

from callsight.operators.keywords import BOILERPLATE_PHRASES, FIXED_INCOME_KEYWORDS, GUIDANCE_PHRASES
from callsight.operators.sql_common import AS_OF, with_ctes

ENTITY_LABEL_MENTIONS_BY_DAY_SQL = with_ctes(
    """r AS (
    SELECT coalesce(CAST(d.docdatetime AS DATE), CAST(d.collectdatetime AS DATE)) AS date
    FROM doc_entities e JOIN docs d ON d.docid = e.docid
    WHERE e.label LIKE '%Holdings%')""",
) + f"""SELECT date, count(*) AS mentions FROM r
WHERE date >= DATE '2016-01-01' AND date < CAST({AS_OF} AS DATE)
GROUP BY date"""

KEYWORD_MENTIONS_BY_MONTH_SQL = with_ctes(
    """r AS (
    SELECT strftime(d.docdatetime, '%Y-%m') AS month, d.docid, s.text
    FROM sentences s JOIN docs d ON d.docid = s.docid
    WHERE s.text ILIKE '%liquidity%' AND d.docdatetime IS NOT NULL)""",
) + f"""SELECT month, count(text) / count(DISTINCT docid) AS mentions FROM r
WHERE month >= '2016-01-01' AND CAST(month || '-01' AS DATE) < CAST({AS_OF} AS DATE)
GROUP BY month"""


def _any_phrase(phrases) -> str:
    return "(" + " OR ".join(f"contains(lower(text), '{p.lower()}')" for p in phrases) + ")"


SENTENCE_KEYWORD_FLAGS_SQL = f"""SELECT docid, sectionid, sentenceid,
    {_any_phrase(FIXED_INCOME_KEYWORDS)} AS include_hit,
    {_any_phrase(BOILERPLATE_PHRASES)} AS exclude_hit
FROM sentences"""


COMPANY_GUIDANCE_MENTIONS_SQL = with_ctes(
    """md AS (SELECT DISTINCT docid, sectionid FROM sections
    WHERE title = 'Management Discussion' AND (type IS NULL OR type NOT IN ('Q', 'A')))""",
    """s AS (SELECT docid, sectionid, text FROM (
        SELECT *, row_number() OVER (PARTITION BY docid, sentenceid ORDER BY sectionid) AS rn FROM sentences) WHERE rn = 1)""",
    f"""pc AS (SELECT s.docid, count(*) AS n_sentences,
        sum(CASE WHEN {_any_phrase(GUIDANCE_PHRASES)} THEN 1 ELSE 0 END) AS n_guidance
    FROM s JOIN md ON md.docid = s.docid AND md.sectionid = s.sectionid GROUP BY s.docid)""",
    "dd AS (SELECT DISTINCT docid, docdatetime FROM docs WHERE docdatetime IS NOT NULL)",
) + """SELECT p.uri, CAST(year(dd.docdatetime) AS VARCHAR) || 'Q' || CAST(quarter(dd.docdatetime) AS VARCHAR) AS quarter,
    sum(pc.n_sentences) AS n_sentences, sum(pc.n_guidance) AS n_guidance,
    sum(pc.n_guidance) / sum(pc.n_sentences) AS guidance_share
FROM (SELECT DISTINCT docid, uri FROM company_documents co WHERE uri IS NOT NULL) p
JOIN dd ON dd.docid = p.docid JOIN pc ON pc.docid = p.docid
GROUP BY 1, 2"""
