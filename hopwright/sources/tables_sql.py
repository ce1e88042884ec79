"""Common table expressions, in DuckDB's SQL, that the `_sql` modules build on.

The SQL states what a query returns as plainly as it can. The tests compare the two.
"""

# `vertices` (id, value, is_default) and `usable` (src, dst, weight): the cheapest arc per pair.
WEIGHTED_GRAPH = """
listed AS (SELECT id, max(value) AS value FROM nodes GROUP BY id),
vertices AS MATERIALIZED (
    SELECT id, value, false AS is_default FROM listed
    UNION ALL
    SELECT id, 1, true
    FROM (SELECT src AS id FROM arcs UNION SELECT dst FROM arcs) ANTI JOIN listed USING (id)
),
usable AS MATERIALIZED (
    SELECT src, dst, min(weight) AS weight FROM arcs WHERE weight IS NOT NULL GROUP BY src, dst
)"""

# The parsed files `article_rows` and `link_rows`, and the graph `vertices` and `links`.
LINK_GRAPH = """
article_rows AS (
    SELECT split_part(line, chr(9), 1) AS id, split_part(line, chr(9), 2) AS name
    FROM article_lines WHERE contains(line, chr(9))
),
link_rows AS (
    SELECT split_part(line, chr(9), 1) AS src, split_part(line, chr(9), 2) AS dst
    FROM link_lines WHERE contains(line, chr(9))
),
vertices AS MATERIALIZED (SELECT id, min(name) AS name FROM article_rows GROUP BY id),
links AS MATERIALIZED (
    SELECT src, dst FROM link_rows
    WHERE src IN (SELECT id FROM vertices) AND dst IN (SELECT id FROM vertices)
)"""

# The persons as `vertices`, the relations between them as `links`, and `friends` both ways.
SOCIAL_GRAPH = """
vertices AS MATERIALIZED (
    SELECT id, name, age FROM people WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY age DESC NULLS LAST, name NULLS LAST) = 1
),
links AS MATERIALIZED (
    SELECT src, dst, relationship FROM relations
    WHERE src IN (SELECT id FROM vertices) AND dst IN (SELECT id FROM vertices)
),
friends AS MATERIALIZED (
    SELECT src, dst FROM links WHERE relationship = 'friend' AND src <> dst
    UNION
    SELECT dst, src FROM links WHERE relationship = 'friend' AND src <> dst
)"""

# The distinct `valid_events`, and the `deciding_events`: the latest of each pair.
LINK_EVENTS = """
valid_events AS (
    SELECT DISTINCT * FROM link_events
    WHERE op IN ('add', 'remove') AND event_ts IS NOT NULL AND src IS NOT NULL AND dst IS NOT NULL
),
deciding_events AS MATERIALIZED (
    SELECT * FROM valid_events
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_ts DESC, event_id DESC) = 1
)"""


def min_costs_cte(
    name: str, sources: str = "(SELECT 1 AS id)", arcs: str = "usable"
) -> str:
    """Define `name` (source, id, cost). It does not end if a source reaches a negative cycle."""
    return f"""
{name}(source, id, cost) USING KEY (source, id) AS (
    SELECT DISTINCT id::BIGINT, id::BIGINT, 0::BIGINT FROM {sources}
    UNION ALL
    SELECT sender.source, arc.dst, min(sender.cost + arc.weight)
    FROM {name} sender
    JOIN {arcs} arc ON arc.src = sender.id
    LEFT JOIN recurring.{name} known ON known.source = sender.source AND known.id = arc.dst
    WHERE known.cost IS NULL OR sender.cost + arc.weight < known.cost
    GROUP BY sender.source, arc.dst
)"""


# `costs` from vertex 1, and `routes` (id, path) along the arcs that are tight under them.
ROUTES = f"""{min_costs_cte("costs")},
tight AS MATERIALIZED (
    SELECT src, dst FROM usable JOIN costs a ON a.id = src JOIN costs b ON b.id = dst
    WHERE a.cost + weight = b.cost
),
routes(id, path) USING KEY (id) AS (
    SELECT 1::BIGINT, [1::BIGINT]
    UNION ALL
    SELECT dst, min(list_append(sender.path, dst))
    FROM routes sender
    JOIN tight ON src = sender.id
    LEFT JOIN recurring.routes known ON known.id = dst
    WHERE known.id IS NULL
    GROUP BY dst
)"""


def rank_iterations_cte(
    name: str, reset_probs: str, iterations: int, links: str = "links"
) -> str:
    """Define `name` (p, k, id, pagerank): the rescaled ranks of `vertices` after `k` iterations.

    `<name>_probs` lists the values of `p`. A self-link of share 0 keeps
    a vertex without incoming links in the recursion.
    """
    return f"""
{name}_probs AS (SELECT unnest([{reset_probs}])::DOUBLE AS p),
{name}_shares AS MATERIALIZED (
    SELECT src, dst, 1::DOUBLE / count(*) OVER (PARTITION BY src) AS share FROM {links}
    UNION ALL
    SELECT id, id, 0 FROM vertices
),
{name}_unscaled(p, k, id, rank) AS (
    SELECT unnest([{reset_probs}])::DOUBLE, 0, id, 1::DOUBLE FROM vertices
    UNION ALL
    SELECT p, k + 1, dst, p + (1 - p) * sum(rank * share)
    FROM {name}_unscaled JOIN {name}_shares ON src = id
    WHERE k < {iterations}
    GROUP BY p, k, dst
),
{name} AS MATERIALIZED (
    SELECT p, k, id, rank / avg(rank) OVER (PARTITION BY p, k) AS pagerank FROM {name}_unscaled
)"""


# `ranks` (id, name, pagerank) of the link graph at the standard settings, and their `top_ranks`.
RANKED_ARTICLES = f"""{LINK_GRAPH},{rank_iterations_cte("iterated", "0.1", 35)},
ranks AS MATERIALIZED (
    SELECT id, name, pagerank FROM iterated JOIN vertices USING (id) WHERE k = 35
),
top_ranks AS (
    SELECT row_number() OVER (ORDER BY round(pagerank, 6) DESC, id)::INT AS position, *
    FROM ranks QUALIFY position <= 20
)"""
