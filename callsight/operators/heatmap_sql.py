"""Reference SQL for the heatmaps with default parameters: level vgi_sector_1, region US,
rating IG, category Q, years 2016-2024 (quarters from 2015 Q1) (see sql_common)."""

from callsight.operators.sql_common import CALL_ROWS, SECTOR, name_of, quarter_of, with_ctes

INDEX_CALL_SENTIMENT_SQL = with_ctes(
    CALL_ROWS,
    """members AS (
    SELECT DISTINCT uri, index_member, split_part(listing, ':', 3) AS ticker FROM (
        SELECT uri, index_member, unnest(tickers) AS listing
        FROM (SELECT uri, unnest(indices) AS index_member, tickers FROM company_profiles))
    WHERE index_member IN ('SPX', 'RUA') AND split_part(listing, ':', 1) = 'US'
      AND split_part(listing, ':', 2) IN ('NASDAQ', 'NYSE', 'AMEX'))""",
) + """SELECT c.uri, m.ticker, m.index_member, c.docid, c.title, c.date, c.category, c.vader
FROM callrows c JOIN members m ON m.uri = c.uri"""

RATED_CALL_ROWS_SQL = INDEX_CALL_SENTIMENT_SQL.replace(
    "SELECT c.uri, m.ticker, m.index_member, c.docid, c.title, c.date, c.category, c.vader\nFROM callrows c JOIN members m ON m.uri = c.uri",
    f"""SELECT r.uri, r.title, r.date, r.category, r.vader, p.region, p.ig_hy, p.vgi_sector_1, p.vgi_sector_2,
    p.vgi_sector_3, p.ticker, {quarter_of('r.date')} AS quarter
FROM (SELECT DISTINCT c.uri, c.title, c.date, c.category, c.vader FROM callrows c JOIN members m ON m.uri = c.uri) r
JOIN company_profiles p ON p.uri = r.uri
WHERE p.ig_hy IS NOT NULL""",
)

_QROWS = """qrows AS (
    SELECT uri, CAST(date_trunc('quarter', date) AS DATE) AS q, vader
    FROM callrows
    WHERE category = 'Q' AND date IS NOT NULL
      AND CAST(date_trunc('quarter', date) AS DATE) BETWEEN DATE '2015-01-01' AND DATE '2024-12-31')"""

HEATMAP_SECTOR_ROW_SQL = with_ctes(CALL_ROWS, _QROWS) + f"""SELECT q AS quarter, avg(vader) AS vader
FROM qrows WHERE uri IN (SELECT uri FROM company_profiles WHERE vgi_sector_3 = {SECTOR})
GROUP BY q"""

_RATED = """rated AS (
    SELECT DISTINCT uri, vgi_sector_1 AS sector FROM company_profiles
    WHERE vgi_sector_1 IS NOT NULL AND region = 'US' AND ig_hy = 'IG')"""

_PCT = """CASE WHEN b = 0 THEN (CASE WHEN v > 0 THEN CAST('Infinity' AS DOUBLE) WHEN v < 0 THEN CAST('-Infinity' AS DOUBLE) END)
    ELSE 100 * (v - b) / b END"""

HEATMAP_BY_SECTOR_SQL = with_ctes(
    CALL_ROWS, _QROWS, _RATED,
    """cells AS (
    SELECT rated.sector, qrows.q, avg(qrows.vader) AS v
    FROM qrows JOIN rated ON rated.uri = qrows.uri
    GROUP BY rated.sector, qrows.q HAVING avg(qrows.vader) IS NOT NULL)""",
    "lagged AS (SELECT sector, q, v, lag(v, 4) OVER (PARTITION BY sector ORDER BY q) AS b FROM cells)",
) + f"""SELECT sector, {quarter_of('q')} AS quarter, {_PCT} AS vader
FROM lagged WHERE b IS NOT NULL AND NOT (b = 0 AND v = 0)"""

_VIEW_SECTOR = """vs AS (
    SELECT sector FROM (SELECT sector, count(DISTINCT uri) AS n FROM rated GROUP BY sector)
    ORDER BY n DESC, sector LIMIT 1)"""

_COMPANY_CELLS = """cells AS (
    SELECT qrows.uri, qrows.q, avg(qrows.vader) AS v
    FROM qrows
    WHERE qrows.uri IN (SELECT uri FROM rated WHERE sector = (SELECT sector FROM vs))
    GROUP BY qrows.uri, qrows.q HAVING avg(qrows.vader) IS NOT NULL)"""

HEATMAP_BY_COMPANY_SQL = with_ctes(
    CALL_ROWS, _QROWS, _RATED, _VIEW_SECTOR, _COMPANY_CELLS,
    "grid AS (SELECT u.uri, g.q FROM (SELECT DISTINCT uri FROM cells) u CROSS JOIN (SELECT DISTINCT q FROM cells) g)",
    """filled AS (
    SELECT grid.uri, grid.q,
        last_value(cells.v IGNORE NULLS) OVER (PARTITION BY grid.uri ORDER BY grid.q
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
    FROM grid LEFT JOIN cells ON cells.uri = grid.uri AND cells.q = grid.q)""",
    "lagged AS (SELECT uri, q, v, lag(v, 4) OVER (PARTITION BY uri ORDER BY q) AS b FROM filled)",
) + f"""SELECT uri, {name_of('uri')} AS name, {quarter_of('q')} AS quarter, {_PCT} AS vader
FROM lagged WHERE v IS NOT NULL AND b IS NOT NULL AND NOT (b = 0 AND v = 0)"""

HEATMAP_YOY_STRICT_SQL = with_ctes(
    CALL_ROWS, _QROWS, _RATED, _VIEW_SECTOR, _COMPANY_CELLS,
    """lagged AS (
    SELECT c.uri, c.q, c.v, p.v AS b FROM cells c JOIN cells p ON p.uri = c.uri AND p.q = c.q - INTERVAL 1 YEAR)""",
) + f"""SELECT uri, {quarter_of('q')} AS quarter, {_PCT} AS vader
FROM lagged WHERE NOT (b = 0 AND v = 0)"""

HEATMAP_VIEW_SQL = HEATMAP_BY_SECTOR_SQL.replace(
    f"SELECT sector, {quarter_of('q')} AS quarter, {_PCT} AS vader",
    f"SELECT sector AS entity, CAST(NULL AS VARCHAR) AS name, {quarter_of('q')} AS quarter, {_PCT} AS vader",
)

HEATMAP_WIDE_MATRIX_SQL = HEATMAP_BY_SECTOR_SQL.replace(
    f"SELECT sector, {quarter_of('q')} AS quarter, {_PCT} AS vader",
    f"SELECT sector AS entity, {quarter_of('q')} AS quarter, {_PCT} AS vader",
)

HEATMAP_BASE_CELLS_SQL = with_ctes(CALL_ROWS) + f"""SELECT uri, {quarter_of('date')} AS quarter, category,
    count(*) AS n_calls, count(vader) AS n_scored, avg(vader) AS vader
FROM callrows WHERE date IS NOT NULL
GROUP BY uri, {quarter_of('date')}, category"""
