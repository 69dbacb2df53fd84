"""Each query against the SQL that states what it returns, on two table folders:
the regular small scale and a copy with shuffled, repeated and empty rows."""

import pytest

from ferrule.plans import clustering, clustering_sql, graph, graph_sql, runs, search, search_sql
from tests.frames import assert_same_rows, duck

CASES = {
    "tokenize_corpus": (search.tokenize_corpus, search_sql.TOKENIZE_CORPUS_SQL),
    "normalize_terms": (search.normalize_terms, search_sql.NORMALIZE_TERMS_SQL),
    "term_occurrences": (search.term_occurrences, search_sql.TERM_OCCURRENCES_SQL),
    "document_lengths": (search.document_lengths, search_sql.DOCUMENT_LENGTHS_SQL),
    "page_index": (search.page_index, search_sql.PAGE_INDEX_SQL),
    "inverted_index": (search.inverted_index, search_sql.INVERTED_INDEX_SQL),
    "top_terms": (search.top_terms, search_sql.TOP_TERMS_SQL),
    "term_indexed": (search.term_indexed, search_sql.TERM_INDEXED_SQL),
    "page_lookup": (search.page_lookup, search_sql.PAGE_LOOKUP_SQL),
    "pages_with_word": (search.pages_with_word, search_sql.PAGES_WITH_WORD_SQL),
    "word_positions": (search.word_positions, search_sql.WORD_POSITIONS_SQL),
    "page_word_entries": (search.page_word_entries, search_sql.PAGE_WORD_ENTRIES_SQL),
    "page_visibility": (search.page_visibility, search_sql.PAGE_VISIBILITY_SQL),
    "replay_actions": (search.replay_actions, search_sql.REPLAY_ACTIONS_SQL),
    "replay_message_counts": (search.replay_message_counts, search_sql.REPLAY_MESSAGE_COUNTS_SQL),
    "pages_with_any": (search.pages_with_any, search_sql.PAGES_WITH_ANY_SQL),
    "pages_with_all": (search.pages_with_all, search_sql.PAGES_WITH_ALL_SQL),
    "word_query_answers": (search.word_query_answers, search_sql.WORD_QUERY_ANSWERS_SQL),
    "term_frequency": (search.term_frequency, search_sql.TERM_FREQUENCY_SQL),
    "inverse_document_frequency": (search.inverse_document_frequency,
                                   search_sql.INVERSE_DOCUMENT_FREQUENCY_SQL),
    "tfidf": (search.tfidf, search_sql.TFIDF_SQL),
    "tfidf_top_pages": (search.tfidf_top_pages, search_sql.TFIDF_TOP_PAGES_SQL),
    "tfidf_pair_scores": (search.tfidf_pair_scores, search_sql.TFIDF_PAIR_SCORES_SQL),
    "ranked_search": (search.ranked_search, search_sql.RANKED_SEARCH_SQL),
    "phrase_search": (search.phrase_search, search_sql.PHRASE_SEARCH_SQL),
    "late_page_matches": (search.late_page_matches, search_sql.LATE_PAGE_MATCHES_SQL),
    "load_action_log": (search.load_action_log, search_sql.LOAD_ACTION_LOG_SQL),
    "load_edge_list": (runs.load_edge_list, graph_sql.LOAD_EDGE_LIST_SQL),
    "distinct_edges": (graph.distinct_edges, graph_sql.DISTINCT_EDGES_SQL),
    "graph_vertices": (graph.graph_vertices, graph_sql.GRAPH_VERTICES_SQL),
    "adjacency": (graph.adjacency, graph_sql.ADJACENCY_SQL),
    "graph_summary": (graph.graph_summary, graph_sql.GRAPH_SUMMARY_SQL),
    "dangling_nodes": (graph.dangling_nodes, graph_sql.DANGLING_NODES_SQL),
    "source_only_nodes": (graph.source_only_nodes, graph_sql.SOURCE_ONLY_NODES_SQL),
    "rank_contributions": (graph.rank_contributions, graph_sql.RANK_CONTRIBUTIONS_SQL),
    "dangling_mass": (graph.dangling_mass, graph_sql.DANGLING_MASS_SQL),
    "pagerank": (graph.pagerank, graph_sql.PAGERANK_SQL),
    "pagerank_snapshots": (graph.pagerank_snapshots, graph_sql.PAGERANK_SNAPSHOTS_SQL),
    "pagerank_trace": (graph.pagerank_trace, graph_sql.PAGERANK_TRACE_SQL),
    "pagerank_convergence": (graph.pagerank_convergence, graph_sql.PAGERANK_CONVERGENCE_SQL),
    "top_bottom_nodes": (graph.top_bottom_nodes, graph_sql.TOP_BOTTOM_NODES_SQL),
    "load_point_file": (runs.load_point_file, clustering_sql.LOAD_POINT_FILE_SQL),
    "point_set_summary": (clustering.point_set_summary, clustering_sql.POINT_SET_SUMMARY_SQL),
    "center_distances": (clustering.center_distances, clustering_sql.CENTER_DISTANCES_SQL),
    "nearest_center": (clustering.nearest_center, clustering_sql.NEAREST_CENTER_SQL),
    "farthest_point": (clustering.farthest_point, clustering_sql.FARTHEST_POINT_SQL),
    "kcenter": (clustering.kcenter, clustering_sql.KCENTER_SQL),
    "kcenter_radius": (clustering.kcenter_radius, clustering_sql.KCENTER_RADIUS_SQL),
    "objective_by_k": (clustering.objective_by_k, clustering_sql.OBJECTIVE_BY_K_SQL),
    "weighted_draw": (clustering.weighted_draw, clustering_sql.WEIGHTED_DRAW_SQL),
    "point_file_quarantine": (clustering.point_file_quarantine,
                              clustering_sql.POINT_FILE_QUARANTINE_SQL),
    "edge_list_quarantine": (graph.edge_list_quarantine, graph_sql.EDGE_LIST_QUARANTINE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    fn, sql = CASES[name]
    got = fn(spark, tables).collect()
    want = duck(tables).execute(sql).fetchall()
    assert_same_rows(got, want, rel=1e-9)
