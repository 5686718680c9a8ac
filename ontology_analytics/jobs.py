"""Catalogue of batch and streaming jobs runnable over a tables folder by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ontology_analytics.plans import (
    counts,
    enrichment,
    meaning,
    neighborhoods,
    ontology,
    pipelines,
    quality,
    repair,
    requests,
    similarity,
    sketches,
    suggestions,
    targets,
)
from ontology_analytics.streaming import counts as stream_counts
from ontology_analytics.streaming import requests as stream_requests

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # association counts
    "association_counts": counts.association_counts_job,
    "batch_association_counts": counts.batch_association_counts_job,
    "scored_association_counts": counts.scored_association_counts_job,
    "association_counts_by_source": counts.association_counts_by_source_job,
    "distinct_gene_count": counts.distinct_gene_count_job,
    "order_results": counts.order_results_job,
    "request_counts": counts.request_counts_job,
    "pair_counts": counts.pair_counts_job,
    "association_counts_with_zero": counts.association_counts_with_zero_job,
    "labelled_association_counts": counts.labelled_association_counts_job,
    "all_disease_counts": counts.all_disease_counts_job,
    "top_diseases_by_gene_count": counts.top_diseases_by_gene_count_job,
    "k_hop_association_counts": ontology.k_hop_association_counts_job,
    "approx_association_counts": sketches.approx_association_counts_job,
    # neighbourhoods
    "disease_neighborhood": neighborhoods.disease_neighborhood_job,
    "self_diseases": neighborhoods.self_diseases_job,
    "child_diseases": neighborhoods.child_diseases_job,
    "parent_diseases": neighborhoods.parent_diseases_job,
    "related_genes": neighborhoods.related_genes_job,
    "query_evidence": neighborhoods.query_evidence_job,
    "gene_query_reach": neighborhoods.gene_query_reach_job,
    "neighborhood_sizes": neighborhoods.neighborhood_sizes_job,
    "query_pair_support": neighborhoods.query_pair_support_job,
    "disease_adjacency": neighborhoods.disease_adjacency_job,
    # whole ontology
    "ancestor_closure": ontology.ancestor_closure_job,
    "descendant_gene_counts": ontology.descendant_gene_counts_job,
    "disease_depth": ontology.disease_depth_job,
    "hierarchy_cycles": ontology.hierarchy_cycles_job,
    "hierarchy_components": ontology.hierarchy_components_job,
    # requests
    "query_label": requests.query_label_job,
    "queries_from_pairs": requests.queries_from_pairs_job,
    "query_pair_rejects": requests.query_pair_rejects_job,
    "repeated_queries": requests.repeated_queries_job,
    "query_profile": requests.query_profile_job,
    "batch_summary": requests.batch_summary_job,
    "unknown_queries": requests.unknown_queries_job,
    # data quality
    "require_columns": pipelines.require_association_columns_job,
    "association_profile": quality.association_profile_job,
    "hierarchy_profile": quality.hierarchy_profile_job,
    "duplicate_associations": quality.duplicate_associations_job,
    "gene_count_per_disease": quality.gene_count_per_disease_job,
    "disease_count_per_gene": quality.disease_count_per_gene_job,
    "orphan_diseases": quality.orphan_diseases_job,
    "label_coverage": quality.label_coverage_job,
    "hierarchy_anomalies": quality.hierarchy_anomalies_job,
    "malformed_ids": quality.malformed_ids_job,
    "id_variants": quality.id_variants_job,
    "association_rejects": quality.association_rejects_job,
    "clean_associations": quality.clean_associations_job,
    # skew and sketches
    "hub_diseases": sketches.hub_diseases_job,
    "approx_heavy_diseases": sketches.approx_heavy_diseases_job,
    "approx_gene_count_per_disease": sketches.approx_gene_count_per_disease_job,
    # genes and diseases
    "target_scores": targets.target_scores_job,
    "similar_diseases": similarity.similar_diseases_job,
    "semantic_disease_similarity": meaning.semantic_disease_similarity_job,
    "redundant_hierarchy_edges": meaning.redundant_hierarchy_edges_job,
    "suggested_associations": suggestions.suggested_associations_job,
    "gene_set_enrichment": enrichment.gene_set_enrichment_job,
    "repair_associations": repair.repair_associations_job,
    # streaming, run until the input is used up
    "request_dedup_stream": stream_requests.request_dedup_stream_job,
    "query_volume_by_hour": stream_requests.query_volume_by_hour_job,
    "streaming_query_counts": stream_counts.streaming_query_counts_job,
    "streaming_association_counts": stream_counts.streaming_association_counts_job,
    "stream_snapshots": stream_counts.stream_snapshots_job,
}
