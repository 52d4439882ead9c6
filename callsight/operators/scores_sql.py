"""Reference SQL for the per-call tables with default parameters (see sql_common)."""

from callsight.operators.sql_common import AS_OF, num, quarter_of, with_ctes

DOCUMENT_SCORE_VALUES_SQL = f"""SELECT docid, scoretype, score AS score_text, {num('score')} AS value,
    {num('score')} IS NOT NULL AS is_valid
FROM doc_scores"""

SENTENCE_SCORE_VALUES_SQL = f"""WITH r AS (SELECT docid, sentenceid, modelname, scoretype, {num('score')} AS v FROM sentence_scores)
SELECT docid, sentenceid, modelname, scoretype, count(*) AS n_rows, count(v) AS n_values, avg(v) AS score,
    coalesce(min(v) <> max(v), false) AS conflicting
FROM r GROUP BY docid, sentenceid, modelname, scoretype"""

_EFF = "CAST(coalesce(docdatetime, collectdatetime) AS DATE)"

EFFECTIVE_CALL_DATES_SQL = with_ctes() + f"""SELECT docid, {_EFF} AS date, docdatetime IS NULL AS from_collect,
    strftime({_EFF}, '%Y-%m') AS month, {quarter_of(_EFF)} AS quarter,
    CAST(date_trunc('quarter', {_EFF}) AS DATE) AS quarter_start,
    {_EFF} >= CAST({AS_OF} AS DATE) AS post_dated,
    CAST(floor((epoch(collectdatetime) - epoch(docdatetime)) / 86400) AS BIGINT) AS collect_lag_days
FROM (SELECT DISTINCT docid, docdatetime, collectdatetime FROM docs)"""

CALL_SECTION_MIX_SQL = """WITH s AS (SELECT DISTINCT docid, sectionid, title, type, startoffsetmillis FROM sections),
c AS (SELECT docid, sectionid, CASE WHEN type IN ('Q', 'A') THEN type ELSE 'MD' END AS category FROM s),
t AS (SELECT docid, count(DISTINCT sectionid) AS n_all FROM s GROUP BY docid)
SELECT c.docid, c.category, count(DISTINCT c.sectionid) AS n_sections, count(DISTINCT se.sentenceid) AS n_sentences,
    count(DISTINCT c.sectionid) / any_value(t.n_all) AS section_share
FROM c JOIN t ON t.docid = c.docid
LEFT JOIN sentences se ON se.docid = c.docid AND se.sectionid = c.sectionid
GROUP BY c.docid, c.category"""

CALL_ANNOTATION_COVERAGE_SQL = with_ctes() + f"""SELECT d.docid,
    (SELECT count(DISTINCT uri) FROM company_documents co WHERE co.docid = d.docid AND co.uri IS NOT NULL) AS n_reps,
    (SELECT count(DISTINCT sectionid) FROM sections s WHERE s.docid = d.docid) AS n_sections,
    (SELECT count(DISTINCT sentenceid) FROM sentences s WHERE s.docid = d.docid) AS n_sentences,
    (SELECT count(DISTINCT sentenceid) FROM sentence_scores s WHERE s.docid = d.docid AND s.modelname = 'vader'
        AND s.scoretype = 'sentence-sentiment' AND {num('s.score')} IS NOT NULL) AS n_vader,
    (SELECT count(*) FROM doc_topics t WHERE t.docid = d.docid) AS n_topics,
    EXISTS (SELECT 1 FROM doc_scores x WHERE x.docid = d.docid AND x.scoretype = 'readability'
        AND {num('x.score')} IS NOT NULL) AS has_readability
FROM (SELECT DISTINCT docid FROM docs) d"""

CALL_ANSWER_BALANCE_SQL = """WITH s AS (SELECT DISTINCT docid, sectionid, type FROM sections WHERE type IN ('Q', 'A')),
j AS (SELECT se.docid, s.type, se.sentenceid FROM sentences se JOIN s ON s.docid = se.docid AND s.sectionid = se.sectionid)
SELECT docid, count(DISTINCT sentenceid) FILTER (WHERE type = 'Q') AS n_question,
    count(DISTINCT sentenceid) FILTER (WHERE type = 'A') AS n_answer,
    CASE WHEN count(DISTINCT sentenceid) FILTER (WHERE type = 'Q') > 0
         THEN count(DISTINCT sentenceid) FILTER (WHERE type = 'A') / count(DISTINCT sentenceid) FILTER (WHERE type = 'Q')
    END AS answer_balance
FROM j GROUP BY docid"""
