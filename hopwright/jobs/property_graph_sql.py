"""DuckDB reference SQL for the output of the property graph job."""

VERTEX_AND_EDGE_VIEWS_SQL = """
SELECT 'vertex' AS kind, id, name, age FROM people
UNION ALL BY NAME
SELECT 'edge' AS kind, src, dst, relationship FROM relations
"""
