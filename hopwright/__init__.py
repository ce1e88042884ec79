"""Graph analytics on Spark DataFrames."""

from hopwright.graph import Graph, GraphSchemaError

__all__ = ["Graph", "GraphSchemaError"]
