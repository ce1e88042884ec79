"""DuckDB SQL equivalents of the ranking queries."""

from hopwright.sources.tables_sql import (
    LINK_EVENTS,
    LINK_GRAPH,
    RANKED_ARTICLES,
    SOCIAL_GRAPH,
    rank_iterations_cte,
)

_RESET_PROBS = "0.7, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05, 0.01"

# CTEs that derive the sweep `log` from the ranks in `iterated`.
_SWEEP_LOG = """
snapshots AS (
    SELECT p, k, id, pagerank,
        pagerank - lag(pagerank, 1, 0) OVER (PARTITION BY p, id ORDER BY k) AS change
    FROM iterated WHERE k > 0 AND k % 5 = 0
),
trace AS MATERIALIZED (
    SELECT *, delta_iter < 0.1 AS converged
    FROM (
        SELECT p, k, sqrt(coalesce(sum(change * change), 0)) AS delta_iter
        FROM (SELECT p, unnest(range(5, 76, 5))::INT AS k FROM iterated_probs)
        LEFT JOIN snapshots USING (p, k)
        GROUP BY p, k
    )
    QUALIFY k <= coalesce(min(k) FILTER (delta_iter < 0.1) OVER (PARTITION BY p), k)
),
gaps AS (
    SELECT p, k, sqrt(sum(gap * gap)) AS delta_reset
    FROM (
        SELECT p, k, pagerank - lag(pagerank, 1, 0) OVER (PARTITION BY id ORDER BY p DESC) AS gap
        FROM snapshots JOIN trace USING (p, k) WHERE converged
    )
    GROUP BY p, k
),
log AS (
    SELECT p AS reset_prob, (k // 5 - 1)::INT AS iter, k AS max_iter, delta_iter,
        coalesce(delta_reset, 0) AS delta_reset, converged
    FROM trace LEFT JOIN gaps USING (p, k)
)"""

# Personalized PageRank CTEs: derive `relevance` (seed, id, pagerank) from `members` (seed, id).
_RELEVANCE = """
restarts AS MATERIALIZED (
    SELECT seed, id, 1::DOUBLE / count(*) OVER (PARTITION BY seed) AS restart FROM members
),
moves AS MATERIALIZED (
    SELECT src, dst, 1::DOUBLE / count(*) OVER (PARTITION BY src) AS share FROM links
    UNION ALL
    SELECT id, id, 0 FROM vertices
),
walk(k, seed, id, rank) AS (
    SELECT 0, seed, id, restart FROM restarts
    UNION ALL
    SELECT k + 1, walk.seed, dst, 0.5 * sum(rank * share) + 0.5 * coalesce(max(restart), 0)
    FROM walk
    JOIN moves ON src = walk.id
    LEFT JOIN restarts ON restarts.seed = walk.seed AND restarts.id = dst
    WHERE k < 10
    GROUP BY k, walk.seed, dst
),
relevance AS (
    SELECT seed, id, rank / sum(rank) OVER (PARTITION BY seed) AS pagerank
    FROM walk WHERE k = 10 AND rank > 0
)"""

ARTICLE_RANKS = f"WITH RECURSIVE {RANKED_ARTICLES} SELECT id, name, pagerank FROM ranks"

TOP_ARTICLES = f"WITH RECURSIVE {RANKED_ARTICLES} SELECT * FROM top_ranks"

TRANSITION_WEIGHTS = f"""
WITH {LINK_GRAPH}
SELECT src, dst, 'links' AS relationship, 1::DOUBLE / count(*) OVER (PARTITION BY src) AS weight
FROM links
"""

RANKS_BY_RELATIONSHIP = f"""
WITH RECURSIVE {SOCIAL_GRAPH},
{rank_iterations_cte("by_friend", "0.1", 35, "(FROM links WHERE relationship = 'friend')")},
{rank_iterations_cte("by_follow", "0.1", 35, "(FROM links WHERE relationship = 'follow')")}
SELECT relationship, id, name, age, pagerank
FROM (SELECT 'friend' AS relationship, * FROM by_friend UNION ALL SELECT 'follow', * FROM by_follow)
JOIN vertices USING (id)
WHERE k = 35
"""

ARC_GRAPH_RANKS = f"""
WITH RECURSIVE
vertices AS (SELECT id FROM nodes UNION SELECT src FROM arcs UNION SELECT dst FROM arcs),
{rank_iterations_cte("iterated", "0.1", 35, "arcs")}
SELECT id, pagerank FROM iterated WHERE k = 35
"""

RANKS_BEFORE_AND_AFTER = f"""
WITH RECURSIVE {RANKED_ARTICLES}, {LINK_EVENTS},
changed AS (
    SELECT src, dst FROM links LEFT JOIN deciding_events USING (src, dst)
    WHERE op IS DISTINCT FROM 'remove'
    UNION ALL
    SELECT src, dst FROM deciding_events ANTI JOIN links USING (src, dst)
    WHERE op = 'add' AND src IN (SELECT id FROM vertices) AND dst IN (SELECT id FROM vertices)
),
{rank_iterations_cte("after", "0.1", 35, "changed")}
SELECT id, ranks.pagerank AS rank_before, after.pagerank AS rank_after
FROM ranks JOIN after USING (id) WHERE k = 35
"""

HUBS_AND_AUTHORITIES = f"""
WITH RECURSIVE {LINK_GRAPH},
moves AS MATERIALIZED (
    SELECT 0 AS half, src, dst FROM links UNION ALL SELECT 1, dst, src FROM links
),
scores(k, id, score) AS (
    SELECT 0, id, 1::DOUBLE FROM vertices
    UNION ALL
    SELECT k + 1, dst, sum(score) FROM scores JOIN moves ON src = id AND half = k % 2
    WHERE k < 20 GROUP BY k, dst
),
scaled AS (SELECT k, id, score / sum(score) OVER (PARTITION BY k) AS score FROM scores)
SELECT id,
    coalesce(max(score) FILTER (k = 20), 0) AS hub,
    coalesce(max(score) FILTER (k = 19), 0) AS authority
FROM vertices LEFT JOIN scaled USING (id) GROUP BY id
"""

RELEVANCE_TO_SOURCES = f"""
WITH RECURSIVE {LINK_GRAPH},
members AS (SELECT DISTINCT id AS seed, id FROM rank_sources SEMI JOIN vertices USING (id)),
{_RELEVANCE}
SELECT seed AS source, id, pagerank FROM relevance
"""

RELEVANCE_TO_TOPICS = f"""
WITH RECURSIVE {LINK_GRAPH},
members AS (
    SELECT DISTINCT topic AS seed, id FROM article_topics SEMI JOIN vertices USING (id)
    WHERE topic IS NOT NULL
),
{_RELEVANCE}
SELECT seed AS topic, id, pagerank FROM relevance
"""

TOP_ARTICLES_PER_TOPIC = f"""
WITH RECURSIVE {RANKED_ARTICLES}
SELECT topic,
    row_number() OVER (PARTITION BY topic ORDER BY round(pagerank, 6) DESC, id)::INT AS position,
    id, name, pagerank
FROM ranks JOIN (SELECT DISTINCT * FROM article_topics WHERE topic IS NOT NULL) USING (id)
QUALIFY position <= 20
"""

TOP_CONTRIBUTORS = f"""
WITH RECURSIVE {RANKED_ARTICLES},
shares AS (
    SELECT src, dst, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY src) AS share
    FROM links GROUP BY src, dst
),
flows AS (
    SELECT dst, src, pagerank * share AS flow FROM shares JOIN ranks ON id = src
    WHERE dst IN (SELECT id FROM top_ranks)
)
SELECT dst AS id,
    row_number() OVER (PARTITION BY dst ORDER BY round(flow, 6) DESC, src)::INT AS position,
    src, flow
FROM flows QUALIFY position <= 5
"""

RANK_AND_DEGREE_PLACES = f"""
WITH RECURSIVE {RANKED_ARTICLES},
scores AS (
    SELECT id, pagerank, count(dst) AS in_degree FROM ranks LEFT JOIN links ON dst = id
    GROUP BY id, pagerank
)
SELECT *,
    rank() OVER (ORDER BY round(pagerank, 6) DESC) AS rank_position,
    rank() OVER (ORDER BY in_degree DESC) AS degree_position,
    degree_position - rank_position AS gain
FROM scores
"""

RANK_FLOW_BETWEEN_TOPICS = f"""
WITH RECURSIVE {RANKED_ARTICLES},
topics AS (
    SELECT id, min(topic) AS topic FROM article_topics GROUP BY id HAVING count(DISTINCT topic) = 1
),
flows AS (
    SELECT src, dst, pagerank / count(*) OVER (PARTITION BY src) AS flow
    FROM links JOIN ranks ON id = src
)
SELECT a.topic AS src_topic, b.topic AS dst_topic, count(*) AS n_links, sum(flow) AS flow
FROM flows LEFT JOIN topics a ON a.id = src LEFT JOIN topics b ON b.id = dst
GROUP BY a.topic, b.topic
"""

RANK_DISTANCE = f"""
WITH RECURSIVE {LINK_GRAPH}, {rank_iterations_cte("iterated", "0.1", 10)}
SELECT sqrt(coalesce(sum(pow(a.pagerank - b.pagerank, 2)), 0)) AS distance
FROM iterated a JOIN iterated b USING (id) WHERE a.k = 5 AND b.k = 10
"""

CONVERGENCE_TRACE = f"""
WITH RECURSIVE {LINK_GRAPH}, {rank_iterations_cte("iterated", "0.3", 75)}, {_SWEEP_LOG}
SELECT iter, max_iter, delta_iter, converged FROM log
"""

LINK_GRAPH_SWEEP = f"""
WITH RECURSIVE {LINK_GRAPH}, {rank_iterations_cte("iterated", _RESET_PROBS, 75)}, {_SWEEP_LOG}
SELECT * FROM log
"""

SOCIAL_GRAPH_SWEEP_REPORT = f"""
WITH RECURSIVE {SOCIAL_GRAPH}, {rank_iterations_cte("iterated", _RESET_PROBS, 75)}, {_SWEEP_LOG}
SELECT reset_prob::VARCHAR AS reset_prob, iter, max_iter, delta_iter, delta_reset FROM log
"""

TOP_STABILITY = f"""
WITH RECURSIVE {RANKED_ARTICLES}, {rank_iterations_cte("varied", _RESET_PROBS, 35)},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY p ORDER BY round(pagerank, 6) DESC, id) AS place
    FROM varied WHERE k = 35
)
SELECT p AS reset_prob,
    count(*) FILTER (place <= 20 AND id IN (SELECT id FROM top_ranks))::INT AS n_shared,
    sqrt(coalesce(sum(pow(placed.pagerank - ranks.pagerank, 2)) FILTER (p <> 0.1), 0)) AS distance
FROM varied_probs LEFT JOIN placed USING (p) LEFT JOIN ranks USING (id) GROUP BY p
"""
