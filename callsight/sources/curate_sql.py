"""Reference SQL for the curation summary: counts per table of rows read, bad rows
(a promised column null, or a section/sentence whose call is not in docs), good rows
removed as exact repeats, and rows kept."""

from callsight.sources.schemas import CALL_REFERENCING, REQUIRED, TABLES


def _table_counts(table: str) -> str:
    bad = " OR ".join(f"{c} IS NULL" for c in REQUIRED[table])
    if table in CALL_REFERENCING:
        bad += " OR docid NOT IN (SELECT docid FROM docs WHERE docid IS NOT NULL)"
    return f"""SELECT '{table}' AS table_name,
    (SELECT count(*) FROM {table}) AS rows_in,
    (SELECT count(*) FROM {table} WHERE {bad}) AS rows_quarantined,
    (SELECT count(*) FROM {table} WHERE NOT ({bad})) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} WHERE NOT ({bad}))) AS rows_duplicate,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} WHERE NOT ({bad}))) AS rows_kept"""


CURATION_SUMMARY_SQL = "\nUNION ALL\n".join(_table_counts(t) for t in TABLES)
