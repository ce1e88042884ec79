"""DuckDB SQL equivalents of the loading queries."""

from hopwright.sources.tables_sql import LINK_EVENTS, LINK_GRAPH, RANKED_ARTICLES

VERTEX_TABLE = f"WITH {LINK_GRAPH} SELECT id, name FROM article_rows"

EDGE_TABLE = (
    f"WITH {LINK_GRAPH} SELECT src, dst, 'links' AS relationship FROM link_rows"
)

FILE_FINDINGS = f"""
WITH {LINK_GRAPH},
findings(file, problem, n_lines) AS (
    SELECT 'vertices', 'no_tab', count(*) FROM article_lines WHERE NOT contains(line, chr(9))
    UNION ALL
    SELECT 'edges', 'no_tab', count(*) FROM link_lines WHERE NOT contains(line, chr(9))
    UNION ALL
    SELECT 'vertices', 'extra_fields', count(*) FROM article_lines
    WHERE len(string_split(line, chr(9))) > 2
    UNION ALL
    SELECT 'edges', 'extra_fields', count(*) FROM link_lines
    WHERE len(string_split(line, chr(9))) > 2
    UNION ALL
    SELECT 'vertices', 'empty_id', count(*) FROM article_rows WHERE id = ''
    UNION ALL
    SELECT 'edges', 'empty_id', count(*) FROM link_rows WHERE src = '' OR dst = ''
    UNION ALL
    SELECT 'vertices', 'repeated', count(*) - count(DISTINCT id) FROM article_rows
    UNION ALL
    SELECT 'edges', 'repeated', count(*) - count(DISTINCT (src, dst)) FROM link_rows
    UNION ALL
    SELECT 'edges', 'unknown_src', count(*) FROM link_rows ANTI JOIN vertices ON id = src
    UNION ALL
    SELECT 'edges', 'unknown_dst', count(*) FROM link_rows ANTI JOIN vertices ON id = dst
    UNION ALL
    SELECT 'edges', 'self_link', count(*) FROM link_rows WHERE src = dst
)
SELECT *, problem = 'no_tab' AND n_lines > 0 AS fatal FROM findings
"""

TOP_ARTICLES_WITH_GRAPH_SIZE = f"""
WITH RECURSIVE {RANKED_ARTICLES}
SELECT *,
    (SELECT count(*) FROM article_rows) AS vertex_count,
    (SELECT max(n) FROM (SELECT count(*) AS n FROM link_rows GROUP BY src)) AS max_out_degree
FROM top_ranks
"""

MERGED_LINKS = f"""
WITH {LINK_GRAPH}, {LINK_EVENTS}
SELECT src, dst, event_id AS last_event_id
FROM (SELECT DISTINCT src, dst FROM link_rows) FULL JOIN deciding_events USING (src, dst)
WHERE op IS DISTINCT FROM 'remove'
"""
