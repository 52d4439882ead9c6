"""Reference SQL for the company lookups with default parameters (see sql_common)."""

from callsight.operators.sql_common import COMPANY, cap_of, name_of, title_of, with_ctes

_PREFIX = f"split_part(regexp_extract({COMPANY}, '[^/]*$'), '_', 1)"

_CANDIDATES = f"""cand AS (
    SELECT lower(label) AS label, uri, count(*) AS cnt
    FROM doc_entities
    WHERE label ILIKE {_PREFIX} || '%' AND uri LIKE 'http://kg.example.net/company/%'
    GROUP BY lower(label), uri)"""

COMPANY_LABEL_CANDIDATES_SQL = with_ctes(_CANDIDATES) + "SELECT label, uri, cnt FROM cand"

RESOLVE_COMPANY_SQL = with_ctes(_CANDIDATES) + """SELECT uri, count(*) AS n_labels, sum(cnt) AS n_mentions
FROM cand GROUP BY uri ORDER BY n_labels DESC, n_mentions DESC, uri LIMIT 1"""

COMPANY_NAMES_SQL = f"""WITH n AS (SELECT uri, {name_of('uri')} AS name FROM (SELECT DISTINCT uri FROM company_profiles))
SELECT uri, name, CASE WHEN name IS NULL THEN NULL ELSE max(uri) OVER (PARTITION BY name) END AS lookup_uri FROM n"""

COMPANY_NAME_FORMS_SQL = f"""SELECT uri, {name_of('uri')} AS name, {title_of('uri')} AS title_name, {cap_of('uri')} AS cap_name
FROM (SELECT DISTINCT uri FROM company_profiles)"""

SECTOR_PEERS_SQL = with_ctes(
    f"s AS (SELECT DISTINCT vgi_sector_3 FROM company_profiles WHERE uri = {COMPANY} AND vgi_sector_3 IS NOT NULL)",
) + """SELECT DISTINCT p.uri AS peer_uri, p.vgi_sector_3 FROM company_profiles p JOIN s ON s.vgi_sector_3 = p.vgi_sector_3"""

AVAILABLE_CALLS_SQL = with_ctes() + f"""SELECT d.docid, d.title, CAST(d.docdatetime AS DATE) AS date
FROM docs d WHERE d.docid IN (SELECT docid FROM company_documents co WHERE uri = {COMPANY})"""

_LISTINGS = """x AS (SELECT uri, unnest(indices) AS index_member, tickers FROM company_profiles),
y AS (SELECT uri, index_member, unnest(tickers) AS listing FROM x)"""

COMPANY_LISTING_PAIRS_SQL = f"""WITH {_LISTINGS}
SELECT uri, index_member, listing, split_part(listing, ':', 1) AS country, split_part(listing, ':', 2) AS exchange,
    split_part(listing, ':', 3) AS ticker
FROM y"""

COMPANY_INDEX_MEMBERSHIP_SQL = f"""WITH {_LISTINGS}
SELECT DISTINCT uri, index_member, split_part(listing, ':', 1) AS country, split_part(listing, ':', 2) AS exchange,
    split_part(listing, ':', 3) AS ticker
FROM y
WHERE index_member IN ('SPX', 'RUA') AND split_part(listing, ':', 1) = 'US'
  AND split_part(listing, ':', 2) IN ('NASDAQ', 'NYSE', 'AMEX')"""

COMPANY_ALIAS_GROUPS_SQL = """WITH RECURSIVE e AS (
    SELECT DISTINCT uri, lower(nfc_normalize(trim(label))) AS label
    FROM doc_entities WHERE uri LIKE 'http://kg.example.net/company/%'
),
walk(uri, reach) AS (
    SELECT DISTINCT uri, uri FROM e
    UNION
    SELECT w.uri, e2.uri FROM walk w JOIN e e1 ON e1.uri = w.reach JOIN e e2 ON e2.label = e1.label
),
g AS (SELECT uri, min(reach) AS group_id, count(DISTINCT reach) AS group_size FROM walk GROUP BY uri),
gl AS (SELECT g.group_id, count(DISTINCT e.label) AS n_labels FROM g JOIN e ON e.uri = g.uri GROUP BY g.group_id)
SELECT g.uri, g.group_id, g.group_size, gl.n_labels FROM g JOIN gl ON gl.group_id = g.group_id"""
