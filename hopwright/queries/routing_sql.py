"""DuckDB SQL equivalents of the routing queries."""

from hopwright.sources.tables_sql import ROUTES, WEIGHTED_GRAPH, min_costs_cte

_REVERSED_ARCS = "(SELECT dst AS src, src AS dst, weight FROM usable)"

_TRIP_COST_CTES = """
stops AS (
    SELECT *, lag(node_id) OVER trip AS previous, row_number() OVER trip > 1 AS ends_leg
    FROM (SELECT DISTINCT * FROM trip_stops)
    WINDOW trip AS (PARTITION BY trip_id ORDER BY seq)
),
trips AS (
    SELECT trip_id,
        first(node_id ORDER BY seq) AS origin,
        last(node_id ORDER BY seq) AS destination,
        count(*) - 1 AS n_legs,
        count(*) FILTER (ends_leg AND weight IS NULL) AS n_broken,
        CASE WHEN n_broken = 0 THEN coalesce(sum(weight), 0)::BIGINT END AS cost
    FROM stops LEFT JOIN usable ON src = previous AND dst = node_id
    GROUP BY trip_id
)"""

DEPOT_COSTS = f"""
WITH RECURSIVE {WEIGHTED_GRAPH}, {min_costs_cte("costs", "depots")}
SELECT source AS depot, id, cost FROM costs
"""

NEAREST_DEPOTS = f"""
WITH RECURSIVE {WEIGHTED_GRAPH}, {min_costs_cte("costs", "depots")}
SELECT id, source AS depot, cost
FROM (SELECT id FROM vertices UNION SELECT id FROM depots) LEFT JOIN costs USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY cost, source) = 1
"""

COSTS_OUT_AND_BACK = f"""
WITH RECURSIVE {WEIGHTED_GRAPH},
{min_costs_cte("outward")},
{min_costs_cte("inward", arcs=_REVERSED_ARCS)}
SELECT id, outward.cost AS cost_out, inward.cost AS cost_back, cost_out + cost_back AS cost_total
FROM vertices LEFT JOIN outward USING (id) LEFT JOIN inward USING (id)
"""

COSTS_WITHIN_FOUR_ARCS = f"""
WITH RECURSIVE {WEIGHTED_GRAPH},
walks(hops, id, cost) AS (
    SELECT 0, 1::BIGINT, 0::BIGINT
    UNION ALL
    SELECT hops + 1, dst, min(cost + weight) FROM walks JOIN usable ON src = id
    WHERE hops < 4 GROUP BY hops, dst
)
SELECT id, cost, hops FROM vertices LEFT JOIN walks USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY cost, hops) = 1
"""

BOTTLENECKS = f"""
WITH RECURSIVE {WEIGHTED_GRAPH},
limits(id, bottleneck) USING KEY (id) AS (
    SELECT dst, weight FROM usable WHERE src = 1
    UNION ALL
    SELECT dst, min(greatest(sender.bottleneck, weight))
    FROM limits sender
    JOIN usable ON src = sender.id
    LEFT JOIN recurring.limits known ON known.id = dst
    WHERE known.id IS NULL OR greatest(sender.bottleneck, weight) < known.bottleneck
    GROUP BY dst
)
SELECT id, bottleneck FROM vertices LEFT JOIN limits USING (id) WHERE id <> 1
"""

ARC_LOADS = f"""
WITH RECURSIVE {WEIGHTED_GRAPH}, {ROUTES},
steps AS (SELECT unnest(path[:-2]) AS src, unnest(path[2:]) AS dst FROM routes WHERE len(path) > 1)
SELECT src, dst, weight, count(*) AS n_routes
FROM steps JOIN usable USING (src, dst) GROUP BY src, dst, weight
"""

HUB_CLOSURE_IMPACT = f"""
WITH RECURSIVE {WEIGHTED_GRAPH},
busiest AS (SELECT dst FROM arcs WHERE dst <> 1 GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 1),
open_arcs AS MATERIALIZED (SELECT * FROM usable ANTI JOIN busiest USING (dst)),
{min_costs_cte("before")},
{min_costs_cte("after", arcs="open_arcs")}
SELECT id, (SELECT dst FROM busiest) AS hub, before.cost AS cost_before, after.cost AS cost_after
FROM before LEFT JOIN after USING (id)
WHERE id <> (SELECT dst FROM busiest) AND after.cost IS DISTINCT FROM before.cost
"""

SHORTEST_COSTS = f"""
WITH RECURSIVE {WEIGHTED_GRAPH}, {min_costs_cte("costs")}
SELECT id, cost FROM vertices LEFT JOIN costs USING (id)
"""

TRIP_LABELS = """
SELECT trip_id, count(*) AS n_stops,
    '[' || string_agg(coalesce(label, 'null'), ', ' ORDER BY seq) || ']' AS labels
FROM (SELECT DISTINCT * FROM trip_stops) LEFT JOIN node_labels ON id = node_id
GROUP BY trip_id
"""

TRIP_COSTS = f"""
WITH {WEIGHTED_GRAPH}, {_TRIP_COST_CTES} SELECT trip_id, n_legs, n_broken, cost FROM trips
"""

TRIP_DETOURS = f"""
WITH RECURSIVE {WEIGHTED_GRAPH}, {_TRIP_COST_CTES}, {min_costs_cte("best", "depots")}
SELECT trip_id, trips.cost, best.cost AS best_cost, trips.cost - best.cost AS detour
FROM trips JOIN best ON source = origin AND id = destination
WHERE n_broken = 0
"""

COSTS_VIA_A_DEPOT = f"""
WITH RECURSIVE {WEIGHTED_GRAPH}, {_TRIP_COST_CTES},
{min_costs_cte("outward", "depots")},
{min_costs_cte("inward", "depots", _REVERSED_ARCS)},
options AS (
    SELECT trip_id, inward.source AS depot, inward.cost + outward.cost AS estimate
    FROM trips
    JOIN inward ON inward.id = origin
    JOIN outward ON outward.source = inward.source AND outward.id = destination
)
SELECT trip_id, origin, destination, depot, estimate FROM trips LEFT JOIN options USING (trip_id)
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY estimate, depot) = 1
"""
