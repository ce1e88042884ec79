"""DuckDB reference SQL for the outputs of the weighted graph jobs."""

from hopwright.sources.tables_sql import ROUTES, WEIGHTED_GRAPH, min_costs_cte

_SOURCE_LABEL_SQL = "coalesce((SELECT label FROM node_labels WHERE id = 1), 'null')"

MAX_PROPAGATION_SQL = f"""
WITH RECURSIVE {WEIGHTED_GRAPH},
spread(id, value) USING KEY (id) AS (
    SELECT id, value FROM vertices
    UNION ALL
    SELECT dst, max(sender.value)
    FROM spread sender
    JOIN arcs ON src = sender.id
    JOIN recurring.spread known ON known.id = dst
    WHERE sender.value > known.value OR (known.value IS NULL AND sender.value IS NOT NULL)
    GROUP BY dst
)
SELECT id, value FROM spread
"""

COST_REPORT_SQL = f"""
WITH RECURSIVE {WEIGHTED_GRAPH}, {min_costs_cte("costs")}
SELECT id, cost,
    'Minimum cost to get from ' || {_SOURCE_LABEL_SQL}
        || ' to ' || coalesce(label, 'null') || ' is ' || cost AS line
FROM vertices LEFT JOIN costs USING (id) LEFT JOIN node_labels USING (id)
"""

ROUTE_REPORT_SQL = f"""
WITH RECURSIVE {WEIGHTED_GRAPH}, {ROUTES},
stops AS (SELECT id, unnest(path) AS stop, generate_subscripts(path, 1) AS place FROM routes),
spelled AS (
    SELECT stops.id, string_agg(coalesce(label, 'null'), ', ' ORDER BY place) AS labels
    FROM stops LEFT JOIN node_labels ON node_labels.id = stop
    GROUP BY stops.id
)
SELECT id, cost, (len(path) - 1)::INT AS hops, array_to_string(path, ',') AS path,
    'Shortest path to get from ' || {_SOURCE_LABEL_SQL}
        || ' to ' || coalesce(label, 'null') || ' is [' || labels || '] with cost ' || cost AS line
FROM vertices
LEFT JOIN costs USING (id)
LEFT JOIN routes USING (id)
LEFT JOIN spelled USING (id)
LEFT JOIN node_labels USING (id)
"""
