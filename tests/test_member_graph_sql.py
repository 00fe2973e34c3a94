"""Member-graph jobs compared with their plain-SQL statements on DuckDB."""

import pytest

from graphtables.plans import member_graph as mg
from tests.conftest import assert_same, data_root

CASES = [
    (mg.graph_size, mg.GRAPH_SIZE_SQL),
    (mg.out_degrees, mg.OUT_DEGREES_SQL),
    (mg.in_degrees, mg.IN_DEGREES_SQL),
    (mg.degrees, mg.DEGREES_SQL),
    (mg.max_in_degree, mg.MAX_IN_DEGREE_SQL),
    (mg.degree_profile, mg.DEGREE_PROFILE_SQL),
    (mg.balanced_degree, mg.BALANCED_DEGREE_SQL),
    (mg.degree_distribution, mg.DEGREE_DISTRIBUTION_SQL),
    (mg.take_vertices, mg.TAKE_VERTICES_SQL),
    (mg.dangling_endpoints, mg.DANGLING_ENDPOINTS_SQL),
    (mg.repeated_follows, mg.REPEATED_FOLLOWS_SQL),
    (mg.aggregate_messages_job, mg.AGGREGATE_MESSAGES_SQL),
    (mg.oldest_follower, mg.OLDEST_FOLLOWER_SQL),
    (mg.avg_follower_age, mg.AVG_FOLLOWER_AGE_SQL),
    (mg.member_follower_report, mg.MEMBER_FOLLOWER_REPORT_SQL),
    (mg.triplets_job, mg.TRIPLETS_SQL),
    (mg.filter_vertices, mg.FILTER_VERTICES_SQL),
    (mg.filter_edges, mg.FILTER_EDGES_SQL),
    (mg.filter_triplets, mg.FILTER_TRIPLETS_SQL),
    (mg.project_triplets, mg.PROJECT_TRIPLETS_SQL),
    (mg.heavy_edge_sentences, mg.HEAVY_EDGE_SENTENCES_SQL),
    (mg.map_vertices, mg.MAP_VERTICES_SQL),
    (mg.map_edges, mg.MAP_EDGES_SQL),
    (mg.subgraph_by_vertex, mg.SUBGRAPH_BY_VERTEX_SQL),
    (mg.subgraph_by_edge, mg.SUBGRAPH_BY_EDGE_SQL),
    (mg.graph_from_tables, mg.GRAPH_FROM_TABLES_SQL),
    (mg.graph_default_vertex, mg.GRAPH_DEFAULT_VERTEX_SQL),
    (mg.triangle_count, mg.TRIANGLE_COUNT_SQL),
    (mg.clustering_coefficient, mg.CLUSTERING_COEFFICIENT_SQL),
    (mg.graph_dump_lines, mg.WRITE_GRAPH_DUMP_SQL),
    (mg.reciprocal_follows, mg.RECIPROCAL_FOLLOWS_SQL),
    (mg.pagerank_job, mg.PAGERANK_SQL),
    (mg.top_members_by_rank, mg.TOP_MEMBERS_BY_RANK_SQL),
    (mg.pregel_hop_counts, mg.PREGEL_HOP_COUNTS_SQL),
    (mg.connected_components_job, mg.CONNECTED_COMPONENTS_SQL),
    (mg.component_members_job, mg.COMPONENT_MEMBERS_SQL),
    (mg.components_of_subgraph, mg.COMPONENTS_OF_SUBGRAPH_SQL),
    (mg.masked_components, mg.MASKED_COMPONENTS_SQL),
    (mg.advisor_groups, mg.ADVISOR_GROUPS_SQL),
    (mg.component_leaders, mg.COMPONENT_LEADERS_SQL),
    (mg.shortest_distances, mg.SHORTEST_DISTANCES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    d = f"{data_root()}/{folder}"
    assert_same(job(spark, d), d, sql)
