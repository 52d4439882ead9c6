"""Reference SQL for review merging and lookup with default parameters:
the call with the most sentence rows and the reviewer with the most records on it."""


_LATEST = """latest AS (
    SELECT user_email, doc_id, section_id, sentence_id, user_name, review_id, is_correct,
        lower(trim(correction)) AS correction, reviewed_at, review_count
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY user_email, doc_id, section_id, sentence_id
                               ORDER BY reviewed_at DESC, review_id DESC) AS rn,
            count(*) OVER (PARTITION BY user_email, doc_id, section_id, sentence_id) AS review_count
        FROM sentence_reviews)
    WHERE rn = 1)"""

LATEST_SENTENCE_REVIEWS_SQL = f"WITH {_LATEST}\nSELECT * FROM latest"

REVIEW_AGREEMENT_BY_USER_SQL = f"""WITH {_LATEST}
SELECT user_email, count(*) AS n_reviews,
    count(*) FILTER (WHERE is_correct) AS n_correct,
    count(*) FILTER (WHERE is_correct IS NULL) AS n_unknown,
    count(*) FILTER (WHERE correction = 'positive') AS n_positive,
    count(*) FILTER (WHERE correction = 'negative') AS n_negative,
    count(*) FILTER (WHERE correction = 'neutral') AS n_neutral,
    CASE WHEN count(*) - count(*) FILTER (WHERE is_correct IS NULL) = 0 THEN NULL
         ELSE count(*) FILTER (WHERE is_correct) / (count(*) - count(*) FILTER (WHERE is_correct IS NULL)) END AS agreement
FROM latest GROUP BY user_email"""

_CALL = """p2 AS (SELECT (SELECT docid FROM (SELECT docid, count(*) AS n FROM sentences GROUP BY docid)
                      ORDER BY n DESC, docid LIMIT 1) AS d),
rv AS (
    SELECT user_name, user_email FROM (
        SELECT user_name, user_email, count(*) FILTER (WHERE doc_id = (SELECT d FROM p2)) AS n_doc, count(*) AS n_all
        FROM sentence_reviews GROUP BY user_name, user_email)
    ORDER BY n_doc DESC, CASE WHEN n_doc = 0 THEN n_all ELSE 0 END DESC, user_email, user_name LIMIT 1)"""

_D = "(SELECT d FROM p2)"

SENTENCE_REVIEW_LOOKUP_SQL = f"""WITH {_CALL}
SELECT review_id AS record_id, user_name, user_email, doc_id, section_id, sentence_id, is_correct, correction, reviewed_at
FROM sentence_reviews
WHERE doc_id = {_D} AND user_name = (SELECT user_name FROM rv) AND user_email = (SELECT user_email FROM rv)"""
