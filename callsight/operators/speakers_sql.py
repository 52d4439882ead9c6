"""Reference SQL of the speaker analytics."""

SPEAKER_ANSWER_BALANCE_SQL = """
WITH turn AS (SELECT DISTINCT docid, sectionid, type FROM sections WHERE type IN ('Q', 'A')),
answer AS (
    SELECT a.docid, a.sectionid, (SELECT max(q.sectionid) FROM turn q
        WHERE q.docid = a.docid AND q.type = 'Q' AND q.sectionid < a.sectionid) AS question
    FROM turn a WHERE a.type = 'A'),
said AS (
    SELECT DISTINCT answer.*, entityid, name FROM answer LEFT JOIN section_speakers USING (docid, sectionid)),
answered AS (
    SELECT docid, entityid, min(name) AS name, count(DISTINCT sectionid) AS n_answers, count(DISTINCT question) AS n_questions,
        count(DISTINCT sentenceid) AS answer_sentences
    FROM said LEFT JOIN sentences USING (docid, sectionid) GROUP BY docid, entityid),
asked AS (
    SELECT said.docid, entityid, count(DISTINCT sentenceid) AS question_sentences
    FROM said LEFT JOIN sentences s ON s.docid = said.docid AND s.sectionid = said.question GROUP BY said.docid, entityid)
SELECT answered.*, question_sentences, answer_sentences / nullif(question_sentences, 0) AS balance
FROM answered JOIN asked ON asked.docid = answered.docid AND asked.entityid IS NOT DISTINCT FROM answered.entityid
"""

PARAGRAPHS_SQL = """
WITH said AS (SELECT DISTINCT docid, sectionid, sentenceid, text FROM sentences),
words AS (
    SELECT docid, sectionid, count(*) AS n_sentences, string_agg(text, ' ' ORDER BY sentenceid) AS text
    FROM said GROUP BY docid, sectionid),
themes AS (
    SELECT docid, sectionid, list(name ORDER BY name) AS topics
    FROM (SELECT DISTINCT s.docid, sectionid, name FROM said s
          JOIN doc_topics t ON t.docid = s.docid AND sentenceid BETWEEN startsentenceid AND endsentenceid)
    GROUP BY docid, sectionid),
firms AS (
    SELECT docid, list(uri ORDER BY uri) AS companies
    FROM (SELECT DISTINCT r.docid, uri FROM doc_entities e
          JOIN relationships r ON r.docid = e.docid AND r.objectentityid = e.entityid
          WHERE uri IS NOT NULL AND model = 'LINKER_V2' AND predicatelabel = 'isCorporateRepresentative')
    GROUP BY docid)
SELECT docid, sectionid, title, docdatetime, category, speaker, coalesce(companies, []) AS companies,
    coalesce(topics, []) AS topics, coalesce(n_sentences, 0) AS n_sentences, coalesce(text, '') AS text
FROM (SELECT DISTINCT docid, sectionid, CASE WHEN type IN ('Q', 'A') THEN type ELSE 'MD' END AS category FROM sections)
LEFT JOIN words USING (docid, sectionid)
LEFT JOIN themes USING (docid, sectionid)
LEFT JOIN (SELECT DISTINCT docid, sectionid, name AS speaker FROM section_speakers) USING (docid, sectionid)
LEFT JOIN (SELECT DISTINCT docid, title, docdatetime FROM docs) USING (docid)
LEFT JOIN firms USING (docid)
"""
