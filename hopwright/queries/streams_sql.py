"""DuckDB reference SQL for the final tables of streaming queries with no batch equivalent."""

from hopwright.sources.tables_sql import LINK_EVENTS, WEIGHTED_GRAPH, min_costs_cte

ARC_END_DEGREES = """
SELECT id, count(*) FILTER (leaves) AS out_degree, count(*) FILTER (NOT leaves) AS in_degree
FROM (SELECT src AS id, true AS leaves FROM arcs UNION ALL SELECT dst, false FROM arcs)
GROUP BY id
"""

LINK_STATES = f"""
WITH {LINK_EVENTS}
SELECT src, dst, op = 'add' AS present, event_id AS last_event_id FROM deciding_events
"""

DAILY_LINK_ACTIVITY = f"""
WITH {LINK_EVENTS}
SELECT event_ts::DATE AS day, dst,
    count(*) FILTER (op = 'add') AS n_added,
    count(*) FILTER (op = 'remove') AS n_removed,
    n_added - n_removed AS net
FROM valid_events WHERE received_ts <= event_ts + INTERVAL 24 HOURS
GROUP BY day, dst
"""

REACHED_COSTS = f"""
WITH RECURSIVE {WEIGHTED_GRAPH}, {min_costs_cte("costs")} SELECT id, cost FROM costs
"""
