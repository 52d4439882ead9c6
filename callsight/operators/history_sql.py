"""Reference SQL of analytics that set a company's calls against its earlier ones."""

_CALLS = """
    SELECT DISTINCT uri, d.docid, docdatetime, CASE WHEN NOT isnan(sentiment) THEN sentiment END AS sentiment
    FROM docs d JOIN relationships r ON r.docid = d.docid
    JOIN doc_entities e ON e.docid = d.docid AND e.entityid = r.objectentityid
    WHERE model = 'LINKER_V2' AND predicatelabel = 'isCorporateRepresentative' AND uri IS NOT NULL
        AND docdatetime IS NOT NULL
"""

EARNINGS_WATCHLIST_SQL = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY uri ORDER BY docdatetime DESC, docid DESC) AS back
    FROM ({_CALLS}) WHERE docdatetime < TIMESTAMP '2025-01-01'),
readable AS (
    SELECT docid, avg(try_cast(trim(score) AS DOUBLE)) AS readability FROM doc_scores
    WHERE scoretype = 'readability' AND isfinite(try_cast(trim(score) AS DOUBLE)) GROUP BY docid),
past AS (
    SELECT uri, count(*) AS n, avg(sentiment) AS sm, stddev_samp(sentiment) AS ss, avg(readability) AS rm,
        stddev_samp(readability) AS rs
    FROM placed LEFT JOIN readable USING (docid) WHERE back > 1 GROUP BY uri)
SELECT p.uri, p.docid, coalesce(n, 0) AS n_earlier, (sentiment - sm) / nullif(ss, 0) AS sentiment_z,
    (readability - rm) / nullif(rs, 0) AS readability_z,
    (SELECT count(DISTINCT name) FROM doc_topics t WHERE t.docid = p.docid AND NOT EXISTS (
        FROM doc_topics o JOIN placed e ON e.docid = o.docid
        WHERE e.uri = p.uri AND e.back > 1 AND o.name = t.name)) AS new_topics
FROM placed p LEFT JOIN readable USING (docid) LEFT JOIN past ON past.uri = p.uri
WHERE back = 1 AND docdatetime >= TIMESTAMP '2025-01-01' - INTERVAL 100 DAY
"""

EVENT_SENTIMENT_STUDY_SQL = f"""
WITH moved AS (
    SELECT docid, sentiment - lag(sentiment) OVER (PARTITION BY uri ORDER BY docdatetime, docid) AS change
    FROM ({_CALLS}) WHERE sentiment IS NOT NULL),
marked AS (
    SELECT class, change, EXISTS (FROM intrinsic_events e WHERE e.docid = moved.docid AND e.class = c.class) AS hit
    FROM (SELECT DISTINCT class FROM intrinsic_events) c LEFT JOIN moved ON change IS NOT NULL),
sides AS (
    SELECT class, count(change) FILTER (hit) AS n_with, count(change) FILTER (NOT hit) AS n_without,
        avg(change) FILTER (hit) AS change_with, avg(change) FILTER (NOT hit) AS change_without,
        var_samp(change) FILTER (hit) AS v1, var_samp(change) FILTER (NOT hit) AS v2
    FROM marked GROUP BY class)
SELECT class, n_with, n_without, change_with, change_without, change_with - change_without AS difference,
    (change_with - change_without) / nullif(sqrt(v1 / n_with + v2 / n_without), 0) AS t
FROM sides
"""
