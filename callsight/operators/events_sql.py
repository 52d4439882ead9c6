"""Reference SQL for the event analytics with default parameters (see sql_common)."""

from callsight.operators.sql_common import COMPANY, with_ctes

_COMPANY_CALLS = f"(SELECT DISTINCT docid FROM company_documents co WHERE uri = {COMPANY})"

COMPANY_TOP_EVENTS_SQL = with_ctes(
    f"""per AS (
    SELECT ie.label, avg(ie.confidence) AS confidence
    FROM {_COMPANY_CALLS} c JOIN docs d ON d.docid = c.docid JOIN intrinsic_events ie ON ie.docid = d.docid
    GROUP BY ie.label HAVING avg(ie.confidence) IS NOT NULL)""",
) + """SELECT label, confidence, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (ORDER BY round(confidence, 9) DESC, label) AS rank FROM per) WHERE rank <= 30"""

SECTOR_EVENT_CLASS_SHARE_SQL = with_ctes(
    "sp AS (SELECT DISTINCT uri, vgi_sector_3 AS sector FROM company_profiles WHERE vgi_sector_3 IS NOT NULL)",
    """r AS (
    SELECT sp.sector, e.class, e.confidence
    FROM company_documents p JOIN sp ON sp.uri = p.uri JOIN intrinsic_events e ON e.docid = p.docid)""",
) + """SELECT sector, class, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY sector) AS share,
    avg(confidence) AS confidence
FROM r GROUP BY sector, class"""

COMPANY_EVENT_TIMELINE_SQL = with_ctes(
    "dd AS (SELECT DISTINCT docid, docdatetime FROM docs WHERE docdatetime IS NOT NULL)",
) + """SELECT p.uri, strftime(dd.docdatetime, '%Y-%m') AS month, e.class, count(*) AS n_events,
    count(DISTINCT p.docid) AS n_calls, avg(e.confidence) AS confidence
FROM (SELECT DISTINCT docid, uri FROM company_documents co WHERE uri IS NOT NULL) p
JOIN dd ON dd.docid = p.docid JOIN intrinsic_events e ON e.docid = p.docid
GROUP BY 1, 2, 3"""
