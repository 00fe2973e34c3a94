"""Graph operators over vertex and edge DataFrames: degrees, neighbour
aggregates, ranks, components, triangles and propagation loops."""
