"""graphtables: property-graph and RDF analytics on Spark DataFrames."""

from graphtables.graph import Graph

__all__ = ["Graph"]
