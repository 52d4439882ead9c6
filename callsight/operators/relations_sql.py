"""Reference SQL for the shared relations (see sql_common)."""

from callsight.operators.sql_common import CALL_ROWS, SECTION_MEANS, with_ctes

SECTION_SENTIMENT_SQL = f"""WITH {SECTION_MEANS}
SELECT DISTINCT s.docid, s.sectionid, sm.vader
FROM sections s
JOIN (SELECT DISTINCT docid FROM company_documents co) c ON c.docid = s.docid
LEFT JOIN sm ON sm.docid = s.docid AND sm.sectionid = s.sectionid"""

CALL_CATEGORY_SENTIMENT_SQL = with_ctes(CALL_ROWS) + "SELECT docid, uri, category, title, date, vader FROM callrows"
