"""DuckDB SQL equivalents of the propagation queries."""

from hopwright.sources.tables_sql import WEIGHTED_GRAPH

GRAPH_MAXIMUM = f"""
WITH {WEIGHTED_GRAPH}
SELECT max(value) AS max_value, max(value) || ' is the maximum value in the graph' AS line
FROM vertices
"""

LARGER_VALUE_MESSAGES = f"""
WITH {WEIGHTED_GRAPH}
SELECT dst AS id, max(a.value) AS msg, count(*) AS n_messages
FROM arcs JOIN vertices a ON a.id = src JOIN vertices b ON b.id = dst
WHERE a.value IS NOT NULL AND (b.value IS NULL OR b.value < a.value)
GROUP BY dst
"""

SMALLEST_ID_WITHIN_THREE_ARCS = f"""
WITH RECURSIVE {WEIGHTED_GRAPH},
moves AS MATERIALIZED (SELECT src, dst FROM arcs UNION SELECT id, id FROM vertices),
states(k, id, state) AS (
    SELECT 0, id, id FROM vertices
    UNION ALL
    SELECT k + 1, dst, min(state) FROM states JOIN moves ON src = id WHERE k < 3 GROUP BY k, dst
)
SELECT id, state FROM states WHERE k = 3
"""

MAXIMUM_ORIGINS = f"""
WITH RECURSIVE {WEIGHTED_GRAPH},
claims(id, claim) USING KEY (id) AS (
    SELECT id, [-value::BIGINT, 0, id] FROM vertices WHERE value IS NOT NULL
    UNION ALL
    SELECT dst, min([sender.claim[1], sender.claim[2] + 1, sender.claim[3]])
    FROM claims sender
    JOIN arcs ON src = sender.id
    LEFT JOIN recurring.claims known ON known.id = dst
    WHERE known.id IS NULL OR [sender.claim[1], sender.claim[2] + 1, sender.claim[3]] < known.claim
    GROUP BY dst
)
SELECT id, (-claim[1])::INT AS value, claim[3] AS origin, claim[2]::INT AS hops
FROM vertices LEFT JOIN claims USING (id)
"""
