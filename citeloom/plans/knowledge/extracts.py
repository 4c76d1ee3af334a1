"""Flat tables of countries, organisations, publishers, journals and conferences.

The table functions take entities with a ``facts`` column. The jobs read the converted entity table if their
``out_dir`` has one, and otherwise parse only the potentially relevant lines of the dump.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.claims import (
    all_values,
    first_value,
    has_any_property,
    is_instance_of,
)
from citeloom.functions.text import clean_label
from citeloom.functions.values import is_present
from citeloom.operators.groups import first_row_per_group
from citeloom.operators.joins import skew_safe_join, union_all
from citeloom.operators.profiles import create_literal_df, fill_missing_counts
from citeloom.plans.knowledge.dump import LANGUAGES, PUBLISHER_PROPERTY, read_facts
from citeloom.sources.formats import JSON_LINES
from citeloom.sources.scratch import materialize, tidy
from citeloom.sources.workspace import Workspace

# Class ids that identify each kind of entity.
COUNTRY_CLASSES = ("Q6256",)
ARTICLE_CLASSES = ("Q13442814",)
PUBLISHER_CLASSES = ("Q2085381", "Q45400320")
JOURNAL_CLASSES = ("Q5633421", "Q737498", "Q773668", "Q1002697", "Q73364223")
CONFERENCE_CLASSES = ("Q47258130", "Q15900647")

# Output column -> external id or text property. Each column holds the property's cleaned first value.
PROPERTIES = {
    "iso2": "P297",
    "iso3": "P298",
    "catalog_id": "P6366",
    "directory_id": "P2427",
    "registry_id": "P3500",
    "open_id": "P6782",
    "name_id": "P213",
    "funder_id": "P3153",
    "web_page": "P856",
    "title": "P1476",
    "short_name": "P1813",
    "issn": "P236",
    "agency_id": "P8375",
    "index_id": "P1156",
    "metrics_id": "P6180",
    "open_access_id": "P5115",
    "citation_id": "P3181",
    "call_id": "P5127",
}

# Properties that reference another entity.
COUNTRY_PROPERTY = "P17"
PARENT_PROPERTY = "P749"
SUBSIDIARY_PROPERTY = "P355"
OWNER_PROPERTY = "P127"

# An entity with one of these ids counts as an organisation or a journal, regardless of its class.
ORGANISATION_ID_PROPERTIES = tuple(
    PROPERTIES[name] for name in ("directory_id", "registry_id", "open_id")
)
JOURNAL_ID_PROPERTIES = tuple(
    PROPERTIES[name] for name in ("issn", "agency_id", "index_id", "open_access_id")
)

ID_SYSTEMS = (
    "catalog_id",
    "directory_id",
    "funder_id",
    "name_id",
    "open_id",
    "registry_id",
)


def _clean_property_columns(*columns: str) -> list[Column]:
    return [
        clean_label(first_value("facts", PROPERTIES[name])).alias(name)
        for name in columns
    ]


def _hierarchy_columns() -> list[Column]:
    return [
        all_values("facts", PARENT_PROPERTY).alias("parents"),
        all_values("facts", SUBSIDIARY_PROPERTY).alias("subsidiaries"),
    ]


def _ownership_columns() -> list[Column]:
    return [
        first_value("facts", PUBLISHER_PROPERTY).alias("publisher_id"),
        all_values("facts", PUBLISHER_PROPERTY).alias("publisher_ids"),
        first_value("facts", OWNER_PROPERTY).alias("owner_id"),
        all_values("facts", OWNER_PROPERTY).alias("owner_ids"),
    ]


def _label(language: str) -> Column:
    return clean_label(F.col("labels")[language]).alias(f"label_{language}")


def _aliases(language: str) -> Column:
    return F.transform(F.col("aliases")[language], clean_label).alias(
        f"aliases_{language}"
    )


def countries(entities: DataFrame) -> DataFrame:
    country_entities = entities.filter(is_instance_of("facts", COUNTRY_CLASSES))
    return country_entities.select(
        "line_no", "id", _label("en"), *_clean_property_columns("iso2", "iso3")
    )


def _extract_entities(
    entities: DataFrame, condition: Column, *columns: Column
) -> DataFrame:
    """Filter entities by ``condition`` and select ``columns``, followed by country codes, labels and aliases."""
    country_codes = first_row_per_group(
        countries(entities), ["id"], ["line_no"]
    ).selectExpr("id AS country_id", "iso2", "iso3")
    filtered = entities.filter(condition).withColumn(
        "country_id", first_value("facts", COUNTRY_PROPERTY)
    )
    return skew_safe_join(filtered, country_codes, ["country_id"], "left").select(
        "line_no",
        "id",
        *columns,
        *country_codes.columns,
        *map(_label, LANGUAGES),
        *map(_aliases, LANGUAGES),
    )


def organisations(entities: DataFrame) -> DataFrame:
    # Exclude articles and countries, which sometimes have an organisation id too.
    is_excluded = is_instance_of("facts", ARTICLE_CLASSES + COUNTRY_CLASSES)
    return _extract_entities(
        entities,
        (F.col("entity_type") == "item")
        & has_any_property("facts", ORGANISATION_ID_PROPERTIES)
        & ~is_excluded,
        has_any_property("facts", [PROPERTIES["catalog_id"]]).alias("has_catalog_id"),
        *_clean_property_columns(
            "catalog_id",
            "directory_id",
            "registry_id",
            "open_id",
            "name_id",
            "funder_id",
            "web_page",
        ),
        *_hierarchy_columns(),
    )


def publishers(entities: DataFrame) -> DataFrame:
    return _extract_entities(
        entities,
        is_instance_of("facts", PUBLISHER_CLASSES),
        has_any_property("facts", ORGANISATION_ID_PROPERTIES).alias("has_org_id"),
        *_clean_property_columns(
            "catalog_id",
            "directory_id",
            "registry_id",
            "open_id",
            "name_id",
            "web_page",
        ),
        *_hierarchy_columns(),
    )


def journals(entities: DataFrame) -> DataFrame:
    is_journal = is_instance_of("facts", JOURNAL_CLASSES)
    has_journal_ids = has_any_property("facts", JOURNAL_ID_PROPERTIES)
    return _extract_entities(
        entities,
        is_journal | has_journal_ids,
        is_journal.alias("is_journal"),
        has_journal_ids.alias("has_journal_ids"),
        *_clean_property_columns(
            "title",
            "short_name",
            "catalog_id",
            "issn",
            "agency_id",
            "index_id",
            "metrics_id",
        ),
        *_clean_property_columns("open_access_id", "citation_id", "web_page"),
        *_ownership_columns(),
    )


def conferences(entities: DataFrame) -> DataFrame:
    return _extract_entities(
        entities,
        is_instance_of("facts", CONFERENCE_CLASSES),
        has_any_property("facts", [PROPERTIES["call_id"]]).alias("has_call_id"),
        *_clean_property_columns(
            "call_id",
            "title",
            "short_name",
            "catalog_id",
            "agency_id",
            "index_id",
            "metrics_id",
        ),
        *_clean_property_columns("web_page"),
        *_ownership_columns(),
    )


def read_entities(workspace: Workspace, *filter_ids: str) -> DataFrame:
    """Read and materialize the countries and the entities that may reference ``filter_ids`` in a single scan."""
    return materialize(read_facts(workspace, filter_ids + COUNTRY_CLASSES))


def kb_countries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the countries with their two-letter and three-letter ISO codes."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.store(
        "kb_countries", countries(read_facts(workspace, COUNTRY_CLASSES))
    )


@tidy
def kb_organisations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and export the organisations with their external ids, hierarchy, country and names."""
    workspace = Workspace(spark, data_dir, out_dir)
    table = workspace.store(
        "kb_organisations",
        organisations(read_entities(workspace, *ORGANISATION_ID_PROPERTIES)),
    )
    workspace.export_parts("kb_organisations.json", table, JSON_LINES)
    return table


@tidy
def kb_publishers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the publishers with their external ids, hierarchy, country and names."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.store(
        "kb_publishers", publishers(read_entities(workspace, *PUBLISHER_CLASSES))
    )


@tidy
def kb_journals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the journals, identified by class or by journal ids, with their publishers and owners."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.store(
        "kb_journals",
        journals(read_entities(workspace, *JOURNAL_CLASSES, *JOURNAL_ID_PROPERTIES)),
    )


@tidy
def kb_conferences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the conference series with their ids, publishers and owners."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.store(
        "kb_conferences", conferences(read_entities(workspace, *CONFERENCE_CLASSES))
    )


def kb_venue_publishers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join journals and conferences to the organisation listed as their first publisher."""
    entities = read_entities(
        Workspace(spark, data_dir, out_dir),
        PUBLISHER_PROPERTY,
        *ORGANISATION_ID_PROPERTIES,
    )
    venues = union_all(
        extract(entities).select(
            F.lit(kind).alias("kind"), "line_no", "id", "label_en", "publisher_id"
        )
        for kind, extract in (("journal", journals), ("conference", conferences))
    ).toDF("kind", "venue_line_no", "venue_id", "venue_label", "org_id")
    org_lookup = organisations(entities).selectExpr(
        "line_no AS org_line_no",
        "id AS org_id",
        "label_en AS org_label",
        "iso2 AS org_iso2",
    )
    return venues.join(org_lookup, "org_id").select(
        "kind",
        "venue_line_no",
        "org_line_no",
        "venue_id",
        "venue_label",
        "org_id",
        "org_label",
        "org_iso2",
    )


def kb_id_pair_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """For each pair of id systems, count the organisations that have an id in both."""
    system_pairs = list(combinations(ID_SYSTEMS, 2))
    id_pairs = F.array(
        *(
            F.struct(
                F.lit(a).alias("id_a"),
                F.lit(b).alias("id_b"),
                F.col(a).alias("a"),
                F.col(b).alias("b"),
            )
            for a, b in system_pairs
        )
    )
    has_both_ids = is_present("a") & is_present("b")
    counts = (
        organisations(
            read_entities(
                Workspace(spark, data_dir, out_dir), *ORGANISATION_ID_PROPERTIES
            )
        )
        .select("id", F.inline(id_pairs))
        .groupBy("id_a", "id_b")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(has_both_ids).alias("n_both"),
            F.count_distinct(F.when(has_both_ids, F.col("id"))).alias("n_entities"),
            F.count_distinct(F.when(has_both_ids, F.col("a"))).alias("n_distinct_a"),
            F.count_distinct(F.when(has_both_ids, F.col("b"))).alias("n_distinct_b"),
        )
    )
    return fill_missing_counts(
        create_literal_df(spark, system_pairs, "id_a string, id_b string"),
        counts,
        ["id_a", "id_b"],
    )
