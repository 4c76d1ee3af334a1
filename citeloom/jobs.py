"""Registry of all jobs, used by the CLI and available via ``from citeloom import jobs``."""

from citeloom.plans.authors.catalog_links import (
    author_identity_clusters,
    author_link_profile,
    catalog_library_author_link,
    doi_conflicts,
    identity_graph_rows,
    person_id_link,
    person_id_link_other_doi,
)
from citeloom.plans.authors.names import (
    approx_heavy_name_blocks,
    author_name_keys,
    name_block_bands,
    name_metaphone_pairs,
    name_pair_similarities,
    name_rule_comparison,
)
from citeloom.plans.authors.persons import author_id_evaluation, person_profiles
from citeloom.plans.authors.publisher_links import (
    publisher_account_summary,
    publisher_author_link,
    publisher_unmatched_records,
)
from citeloom.plans.authors.record_files import load_author_records
from citeloom.plans.authors.rows import (
    catalog_author_rows,
    library_author_rows,
    works_author_rows,
)
from citeloom.plans.authors.works_links import (
    signature_coverage_gap,
    signature_link_export,
    signature_near_misses,
    works_library_author_link,
    works_library_overlap,
)
from citeloom.plans.catalog.abstracts import abstract_text_rebuild
from citeloom.plans.catalog.citations import approx_citation_quantiles, citation_rank
from citeloom.plans.catalog.load import load_catalog
from citeloom.plans.catalog.release import import_release
from citeloom.plans.catalog.statistics import (
    catalog_integrity_report,
    papers_by_type_year,
    publisher_venue_counts,
    references_by_doc_type,
)
from citeloom.plans.corpus.documents import top_author_documents, top_subject_documents
from citeloom.plans.corpus.sample import venue_sample_export
from citeloom.plans.corpus.topic import (
    topic_citation_histogram,
    topic_corpus_closure,
    topic_corpus_expand,
    topic_corpus_export,
    topic_corpus_facets,
    topic_corpus_metadata,
    topic_heading_facet,
)
from citeloom.plans.disambiguation.catalog_blocks import catalog_name_disambiguation
from citeloom.plans.disambiguation.features import (
    compare_signature_file,
    signature_feature_rows,
    signature_pair_features,
)
from citeloom.plans.disambiguation.learning import (
    same_author_classifier,
    signature_clustering,
)
from citeloom.plans.disambiguation.pretrained import score_pairs_with_model
from citeloom.plans.evaluation.list_files import load_evaluation_lists
from citeloom.plans.evaluation.lists import (
    eval_citation_export,
    eval_embedding_export,
    eval_field_coverage,
    eval_paper_match,
    eval_subject_counts,
)
from citeloom.plans.evaluation.models import triplet_vector_evaluation
from citeloom.plans.evaluation.triplets import triplet_field_stats, triplet_paper_subset
from citeloom.plans.journals.incremental import journal_weights_incremental
from citeloom.plans.journals.profiles import (
    journal_group_rows,
    journal_subject_scores,
    journal_subject_weights,
    journal_top_papers,
)
from citeloom.plans.knowledge.dump import (
    convert_dump_file,
    kb_claim_values,
    kb_dump_convert,
    kb_entity_extract,
    kb_entity_names,
)
from citeloom.plans.knowledge.extracts import (
    kb_conferences,
    kb_countries,
    kb_id_pair_coverage,
    kb_journals,
    kb_organisations,
    kb_publishers,
    kb_venue_publishers,
)
from citeloom.plans.knowledge.index import kb_stored_extracts
from citeloom.plans.library.records import (
    library_profile,
    load_library,
    multi_id_records,
)
from citeloom.plans.organisations.affiliations import (
    affiliation_match_evaluation,
    affiliation_match_totals,
    affiliation_resolution,
    org_ancestors,
)
from citeloom.plans.organisations.listing import (
    org_id_backfill,
    org_list_load,
    org_missing_ids,
)
from citeloom.plans.organisations.matching import (
    org_duplicate_clusters,
    org_match_candidates,
)
from citeloom.plans.organisations.merging import (
    org_case_lookup,
    org_directory_merge,
    org_id_audit,
    org_registry_merge,
    publish_full_registry,
)
from citeloom.plans.organisations.similar_names import approx_org_name_matches
from citeloom.plans.sales import roll_up_sales
from citeloom.plans.subjects.author_counts import approx_author_counts
from citeloom.plans.subjects.names import shared_subject_pages, subject_alias_merge
from citeloom.plans.subjects.tags import (
    paper_subject_levels,
    subject_hierarchy_rollup,
    zero_score_papers,
    zero_scores_by_level,
)
from citeloom.plans.vectors.documents import (
    document_topic_vectors,
    paper_embedding_export,
    vector_model_comparison,
)
from citeloom.plans.vectors.fields import field_classifier
from citeloom.plans.vectors.models import import_model_vectors, model_vector_import
from citeloom.plans.vectors.search import approx_similar_papers
from citeloom.plans.vectors.topics import abstract_topic_model
from citeloom.plans.works.feed import import_feed_files, works_dump_load
from citeloom.plans.works.institutions import works_institution_report
from citeloom.plans.works.screening import retractions_by_venue, review_phrase_filter
from citeloom.streaming.citations import admit_cited_papers
from citeloom.streaming.knowledge import convert_arriving_entities
from citeloom.streaming.person_ids import link_arriving_records
from citeloom.streaming.works import monitor_updates, upsert_works

JOBS = {
    job.__name__: job
    for job in (
        catalog_library_author_link,
        person_id_link,
        person_id_link_other_doi,
        doi_conflicts,
        author_link_profile,
        identity_graph_rows,
        author_identity_clusters,
        person_profiles,
        author_id_evaluation,
        load_author_records,
        author_name_keys,
        name_pair_similarities,
        name_metaphone_pairs,
        name_rule_comparison,
        name_block_bands,
        approx_heavy_name_blocks,
        publisher_author_link,
        publisher_account_summary,
        publisher_unmatched_records,
        catalog_author_rows,
        library_author_rows,
        works_author_rows,
        works_library_author_link,
        works_library_overlap,
        signature_link_export,
        signature_coverage_gap,
        signature_near_misses,
        abstract_text_rebuild,
        citation_rank,
        approx_citation_quantiles,
        load_catalog,
        import_release,
        papers_by_type_year,
        references_by_doc_type,
        publisher_venue_counts,
        catalog_integrity_report,
        top_author_documents,
        top_subject_documents,
        venue_sample_export,
        topic_corpus_expand,
        topic_corpus_export,
        topic_corpus_metadata,
        topic_corpus_facets,
        topic_heading_facet,
        topic_citation_histogram,
        topic_corpus_closure,
        catalog_name_disambiguation,
        signature_feature_rows,
        signature_pair_features,
        compare_signature_file,
        same_author_classifier,
        signature_clustering,
        score_pairs_with_model,
        eval_paper_match,
        eval_field_coverage,
        eval_subject_counts,
        eval_citation_export,
        eval_embedding_export,
        triplet_paper_subset,
        triplet_field_stats,
        triplet_vector_evaluation,
        load_evaluation_lists,
        journal_weights_incremental,
        journal_top_papers,
        journal_subject_weights,
        journal_subject_scores,
        journal_group_rows,
        kb_dump_convert,
        convert_dump_file,
        kb_claim_values,
        kb_entity_names,
        kb_entity_extract,
        kb_countries,
        kb_organisations,
        kb_publishers,
        kb_journals,
        kb_conferences,
        kb_venue_publishers,
        kb_id_pair_coverage,
        kb_stored_extracts,
        load_library,
        multi_id_records,
        library_profile,
        affiliation_match_evaluation,
        affiliation_match_totals,
        org_ancestors,
        affiliation_resolution,
        org_list_load,
        org_missing_ids,
        org_id_backfill,
        org_match_candidates,
        org_duplicate_clusters,
        org_directory_merge,
        org_registry_merge,
        publish_full_registry,
        org_id_audit,
        org_case_lookup,
        approx_org_name_matches,
        roll_up_sales,
        approx_author_counts,
        subject_alias_merge,
        shared_subject_pages,
        paper_subject_levels,
        zero_scores_by_level,
        zero_score_papers,
        subject_hierarchy_rollup,
        document_topic_vectors,
        vector_model_comparison,
        paper_embedding_export,
        model_vector_import,
        import_model_vectors,
        field_classifier,
        approx_similar_papers,
        abstract_topic_model,
        import_feed_files,
        works_dump_load,
        review_phrase_filter,
        retractions_by_venue,
        works_institution_report,
        admit_cited_papers,
        convert_arriving_entities,
        link_arriving_records,
        upsert_works,
        monitor_updates,
    )
}
