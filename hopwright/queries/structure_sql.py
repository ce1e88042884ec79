"""DuckDB reference SQL for the structure queries."""

from hopwright.sources.tables_sql import LINK_GRAPH, SOCIAL_GRAPH, WEIGHTED_GRAPH

COMPLETED_VERTICES = f"WITH {WEIGHTED_GRAPH} SELECT id, value, is_default FROM vertices"

TRIPLETS = f"""
WITH {SOCIAL_GRAPH}
SELECT src, a.name AS src_name, a.age AS src_age, relationship,
    dst, b.name AS dst_name, b.age AS dst_age
FROM links JOIN vertices a ON a.id = src JOIN vertices b ON b.id = dst
"""

OUT_DEGREES = f"""
WITH {LINK_GRAPH} SELECT src AS id, count(*) AS out_degree FROM link_rows GROUP BY src
"""

IN_DEGREES = f"""
WITH {LINK_GRAPH} SELECT dst AS id, count(*) AS in_degree FROM link_rows GROUP BY dst
"""

GRAPH_SIZE = """
SELECT
    (SELECT count(*) FROM people) AS vertex_count,
    (SELECT count(*) FROM relations) AS edge_count,
    (SELECT max(n) FROM (SELECT count(*) AS n FROM relations GROUP BY src)) AS max_out_degree
"""

DEGREE_DISTRIBUTION = f"""
WITH {WEIGHTED_GRAPH},
degrees AS (
    SELECT 'out' AS direction, count(src) AS degree
    FROM vertices LEFT JOIN arcs ON src = id GROUP BY id
    UNION ALL
    SELECT 'in', count(dst) FROM vertices LEFT JOIN arcs ON dst = id GROUP BY id
)
SELECT direction, degree, count(*) AS n_vertices,
    sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)::BIGINT AS n_at_least
FROM degrees GROUP BY direction, degree
"""

ID_PROBLEMS = """
WITH ends AS (
    SELECT 'src' AS side, src AS id FROM relations UNION ALL SELECT 'dst', dst FROM relations
)
SELECT
    CASE WHEN id IS NULL THEN 'null_id'
        WHEN count(DISTINCT (name, age)) = 1 THEN 'repeated_id'
        ELSE 'conflicting_id' END AS problem,
    id, count(*) AS n_rows
FROM people GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT CASE WHEN id IS NULL THEN 'null_' ELSE 'unknown_' END || side, id, count(*)
FROM ends ANTI JOIN people USING (id) GROUP BY side, id
"""

MISSING_TARGETS = f"""
WITH {LINK_GRAPH}
SELECT dst AS id, count(*) AS n_links, count(DISTINCT src) AS n_sources
FROM link_rows ANTI JOIN vertices ON vertices.id = dst GROUP BY dst
"""

SIMPLE_ARCS = """
SELECT src, dst, min(weight) AS weight, count(*) AS n_arcs
FROM arcs WHERE src <> dst GROUP BY src, dst
"""

FRIENDS_OVER_THIRTY = f"""
WITH {SOCIAL_GRAPH},
kept AS (SELECT * FROM vertices WHERE age > 30),
kept_links AS (
    SELECT src, dst FROM links
    WHERE relationship = 'friend' AND src IN (SELECT id FROM kept) AND dst IN (SELECT id FROM kept)
)
SELECT id, name, age,
    (SELECT count(*) FROM kept_links WHERE src = id) AS out_degree,
    (SELECT count(*) FROM kept_links WHERE dst = id) AS in_degree
FROM kept
"""

FOLLOWER_AGES = f"""
WITH {SOCIAL_GRAPH},
followers AS (
    SELECT DISTINCT dst AS id, src, age AS follower_age FROM links JOIN vertices ON id = src
    WHERE relationship = 'follow' AND src <> dst
)
SELECT id, count(src) AS n_followers, count(follower_age) AS n_with_age,
    min(follower_age) AS min_age, max(follower_age) AS max_age, avg(follower_age) AS mean_age
FROM vertices LEFT JOIN followers USING (id) GROUP BY id
"""

RECIPROCITY = """
WITH pairs AS (
    SELECT DISTINCT relationship, src, dst FROM relations
    WHERE relationship IS NOT NULL AND src <> dst
)
SELECT a.relationship, count(*) AS n_pairs, count(b.src) AS n_returned,
    count(b.src)::DOUBLE / count(*) AS reciprocity
FROM pairs a
LEFT JOIN pairs b ON b.relationship = a.relationship AND b.src = a.dst AND b.dst = a.src
GROUP BY a.relationship
"""
