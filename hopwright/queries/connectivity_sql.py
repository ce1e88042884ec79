"""DuckDB SQL equivalents of the exact (non-approximate) connectivity queries."""

from hopwright.sources.tables_sql import LINK_GRAPH, SOCIAL_GRAPH, WEIGHTED_GRAPH

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {WEIGHTED_GRAPH},
ties AS MATERIALIZED (SELECT src, dst FROM arcs UNION SELECT dst, src FROM arcs),
smallest(id, component) USING KEY (id) AS (
    SELECT id, id FROM vertices
    UNION ALL
    SELECT dst, min(sender.component)
    FROM smallest sender
    JOIN ties ON src = sender.id
    JOIN recurring.smallest known ON known.id = dst
    WHERE sender.component < known.component
    GROUP BY dst
)
SELECT id, component, count(*) OVER (PARTITION BY component) AS size FROM smallest
"""

HOP_DISTANCES = f"""
WITH RECURSIVE {LINK_GRAPH},
reached(id, hops, source) USING KEY (id) AS (
    SELECT id, 0, id FROM vertices SEMI JOIN rank_sources USING (id)
    UNION ALL
    SELECT dst, min(sender.hops) + 1, min(sender.source)
    FROM reached sender
    JOIN links ON src = sender.id
    LEFT JOIN recurring.reached known ON known.id = dst
    WHERE known.id IS NULL
    GROUP BY dst
)
SELECT id, hops, source FROM vertices LEFT JOIN reached USING (id)
"""

_PROPAGATED_LABELS = """
voters AS MATERIALIZED (SELECT src, dst FROM friends UNION ALL SELECT id, id FROM vertices),
adopted(k, id, label) AS (
    SELECT 0, id, id FROM vertices
    UNION ALL
    SELECT k + 1, dst, first(label ORDER BY votes DESC, label)
    FROM (
        SELECT k, dst, label, count(*) AS votes FROM adopted JOIN voters ON src = id
        WHERE k < 5 GROUP BY k, dst, label
    )
    GROUP BY k, dst
),
members AS MATERIALIZED (SELECT id, label AS community FROM adopted WHERE k = 5)"""

LABEL_COMMUNITIES = f"""
WITH RECURSIVE {SOCIAL_GRAPH}, {_PROPAGATED_LABELS}
SELECT id, community, count(*) OVER (PARTITION BY community) AS size FROM members
"""

COMMUNITY_QUALITY = f"""
WITH RECURSIVE {SOCIAL_GRAPH}, {_PROPAGATED_LABELS},
counts AS (
    SELECT a.community, count(DISTINCT a.id) AS size,
        count(*) FILTER (a.community = b.community AND src < dst) AS n_inside,
        count(*) FILTER (a.community <> b.community) AS n_leaving,
        greatest((SELECT count(*) FROM friends), 1)::DOUBLE AS all_ends
    FROM members a LEFT JOIN friends ON src = a.id LEFT JOIN members b ON b.id = dst
    GROUP BY a.community
)
SELECT community, size, n_inside, n_leaving,
    n_leaving::DOUBLE / greatest(2 * n_inside + n_leaving, 1) AS conductance,
    2 * n_inside / all_ends - pow((2 * n_inside + n_leaving) / all_ends, 2) AS modularity
FROM counts
"""

TRIANGLE_COUNTS = f"""
WITH {SOCIAL_GRAPH},
ties AS MATERIALIZED (
    SELECT DISTINCT least(src, dst) AS low, greatest(src, dst) AS high FROM links WHERE src <> dst
),
ends AS (SELECT unnest([low, high]) AS vertex FROM ties),
corners AS (
    SELECT unnest([a.low, a.high, b.high]) AS vertex
    FROM ties a JOIN ties b ON b.low = a.high JOIN ties c ON c.low = a.low AND c.high = b.high
),
counts AS (
    SELECT id,
        (SELECT count(*) FROM ends WHERE vertex = id) AS degree,
        (SELECT count(*) FROM corners WHERE vertex = id) AS n_triangles
    FROM vertices
)
SELECT *, if(degree < 2, 0, 2 * n_triangles::DOUBLE / degree / (degree - 1)) AS clustering
FROM counts
"""

FRIEND_SUGGESTIONS = f"""
WITH {SOCIAL_GRAPH},
shared AS (
    SELECT a.src, b.dst, count(*) AS n_common FROM friends a JOIN friends b ON b.src = a.dst
    WHERE a.src <> b.dst GROUP BY a.src, b.dst
)
SELECT src AS id,
    row_number() OVER (PARTITION BY src ORDER BY n_common DESC, dst)::INT AS position,
    dst AS candidate, n_common
FROM shared ANTI JOIN friends USING (src, dst)
QUALIFY position <= 10
"""
