"""Convert the dump, a JSON array with one entity per line, into a nested table."""

import operator
import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.claims import all_values, simplify_claims
from citeloom.functions.text import clean_label, parse_json_object
from citeloom.functions.values import flatten_arrays, length_or_zero, or_empty
from citeloom.operators.joins import with_computed_column
from citeloom.sources.formats import JSON_LINES, read_lines
from citeloom.sources.scratch import materialize, tidy
from citeloom.sources.tables import read_table, ensure_parallelism
from citeloom.sources.workspace import Workspace

LANGUAGES = ("en", "fr", "de", "es")
PUBLISHER_PROPERTY = "P123"

# Lines up to this length are the array's brackets or stray commas.
FILLER_LENGTH = 10

_TERM_TYPE = "struct<value:string>"
_VALUE_TYPE = "struct<type:string,value:string>"
_SNAK_TYPE = f"struct<snaktype:string,property:string,datatype:string,hash:string,datavalue:{_VALUE_TYPE}>"
_SNAK_MAP_TYPE = f"map<string,array<{_SNAK_TYPE}>>"
_CLAIM_TYPE = f"""struct<
    id:string, type:string, rank:string, mainsnak:{_SNAK_TYPE}, qualifiers:{_SNAK_MAP_TYPE},
    references:array<struct<hash:string,snaks:{_SNAK_MAP_TYPE},`snaks-order`:array<string>>>>"""
_ENTITY_TYPE = f"""struct<
    id:string, type:string, labels:map<string,{_TERM_TYPE}>, descriptions:map<string,{_TERM_TYPE}>,
    aliases:map<string,array<{_TERM_TYPE}>>, claims:map<string,array<{_CLAIM_TYPE}>>,
    sitelinks:map<string,struct<site:string,title:string,badges:array<string>,url:string>>>"""
_MINIMAL_ENTITY_TYPE = f"""struct<
    id:string, type:string, labels:map<string,{_TERM_TYPE}>, aliases:map<string,array<{_TERM_TYPE}>>,
    claims:map<string,array<struct<rank:string,mainsnak:struct<datavalue:{_VALUE_TYPE}>>>>>"""


def _value_fields(snak: Column) -> list[Column]:
    return [
        snak["datavalue"]["type"].alias("value_type"),
        snak["datavalue"]["value"].alias("value"),
    ]


def _snak_struct(snak: Column) -> Column:
    return F.struct(
        snak["snaktype"].alias("snak_type"),
        snak["property"].alias("property"),
        snak["datatype"].alias("data_type"),
        snak["hash"].alias("hash"),
        *_value_fields(snak),
    )


def _flatten_snaks(snaks_by_property: Column) -> Column:
    return F.transform(flatten_arrays(F.map_values(snaks_by_property)), _snak_struct)


def _full_claim_fields(claim: Column) -> list[Column]:
    def reference_struct(reference: Column) -> Column:
        return F.struct(
            reference["hash"].alias("hash"),
            _flatten_snaks(reference["snaks"]).alias("snaks"),
            reference["snaks-order"].alias("snaks_order"),
        )

    return [
        claim["id"].alias("id"),
        claim["type"].alias("claim_type"),
        _snak_struct(claim["mainsnak"]).alias("main_snak"),
        _flatten_snaks(claim["qualifiers"]).alias("qualifiers"),
        or_empty(F.transform(claim["references"], reference_struct)).alias(
            "references"
        ),
    ]


def _minimal_claim_fields(claim: Column) -> list[Column]:
    return [F.struct(*_value_fields(claim["mainsnak"])).alias("main_snak")]


def _flatten_claims(get_fields: Callable[[Column], list[Column]]) -> Column:
    """Flatten claims in source order, each with its property, position within it, rank and ``get_fields`` columns."""

    def build_property_claims(entry: Column) -> Column:
        return F.transform(
            entry["value"],
            lambda claim, index: F.struct(
                entry["key"].alias("property"),
                (index + 1).alias("position"),
                claim["rank"].alias("rank"),
                *get_fields(claim),
            ),
        )

    return flatten_arrays(F.transform(F.map_entries("claims"), build_property_claims))


def _parse_entity_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Parse entity lines, unwrapping labels and aliases to strings and leaving other values as parsed."""
    line = F.col("line")
    json_text = F.when(line.endswith(","), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    parsed = with_computed_column(
        lines.filter(F.length(line) > FILLER_LENGTH),
        "line",
        parse_json_object(json_text, schema),
    )
    name_columns = {
        "labels": F.transform_values("labels", lambda _, term: term["value"]),
        "aliases": F.transform_values("aliases", lambda _, terms: terms["value"]),
    }
    entities = parsed.select("line_no", "line.*").dropna(subset=["id", "type"])
    return entities.withColumns(name_columns).withColumnRenamed("type", "entity_type")


def parse_nested_entities(lines: DataFrame) -> DataFrame:
    """Parse each valid entity line with the full schema. Object values are kept as JSON strings."""
    return _parse_entity_lines(lines, _ENTITY_TYPE).withColumns(
        {
            "descriptions": F.transform_values(
                "descriptions", lambda _, term: term["value"]
            ),
            "claims": _flatten_claims(_full_claim_fields),
            "sitelinks": or_empty(F.map_values("sitelinks")),
        }
    )


def parse_entity_facts(lines: DataFrame) -> DataFrame:
    """Parse only entity names and simplified claims (``facts``), which is much cheaper than a full parse."""
    return (
        _parse_entity_lines(lines, _MINIMAL_ENTITY_TYPE)
        .withColumn("facts", simplify_claims(_flatten_claims(_minimal_claim_fields)))
        .drop("claims")
    )


def find_rejected_lines(lines: DataFrame, entities: DataFrame) -> DataFrame:
    """Return non-filler lines that failed to parse as an entity. The large anti join uses only line numbers."""
    candidates = lines.filter(F.length("line") > FILLER_LENGTH)
    unparsed_line_numbers = materialize(
        lines.select("line_no").join(entities, "line_no", "left_anti")
    )
    return candidates.join(unparsed_line_numbers, "line_no", "left_semi")


def read_dump(
    spark: SparkSession, data_dir: str, filter_ids: Sequence[str] = ()
) -> DataFrame:
    """Read the dump lines, optionally prefiltering to those that may contain a given P or Q id to save parsing."""
    lines = read_table(spark, data_dir, "entity_dump")
    if filter_ids:
        # JSON may also encode a digit, P or Q as a Unicode escape with one of these prefixes.
        substrings = [*filter_ids, "\\u003", "\\u005"]
        lines = lines.filter(
            reduce(
                operator.or_,
                (F.col("line").contains(substring) for substring in substrings),
            )
        )
    return ensure_parallelism(lines)


def count_entity_parts(entities: DataFrame) -> DataFrame:
    """Return each entity's English label and the element counts of its nested fields."""

    def count_across_claims(field: str) -> Column:
        return F.aggregate(
            "claims", F.lit(0), lambda total, claim: total + F.size(claim[field])
        )

    return entities.select(
        "line_no",
        "id",
        "entity_type",
        F.col("labels")["en"].alias("label_en"),
        *(
            length_or_zero(field).alias(f"n_{field}")
            for field in ("labels", "descriptions", "sitelinks")
        ),
        F.size(flatten_arrays(F.map_values("aliases"))).alias("n_aliases"),
        F.size("claims").alias("n_claims"),
        *(
            count_across_claims(field).alias(f"n_{field}")
            for field in ("qualifiers", "references")
        ),
    )


def convert_dump(
    workspace: Workspace, lines: DataFrame, files: int | None = None
) -> DataFrame:
    """Write the nested entity table, which later jobs with the same ``out_dir`` read instead of the dump."""
    entities = workspace.store_stage(
        "entities", parse_nested_entities(ensure_parallelism(lines)), files
    )
    workspace.store("rejected_entity_lines", find_rejected_lines(lines, entities))
    return entities


def extract_entity_facts(entities: DataFrame) -> DataFrame:
    """Project a nested entity table to the schema returned by `parse_entity_facts`."""
    return entities.select(
        "line_no",
        "id",
        "entity_type",
        "labels",
        "aliases",
        simplify_claims("claims").alias("facts"),
    )


def read_facts(workspace: Workspace, filter_ids: Sequence[str] = ()) -> DataFrame:
    """Read entity facts from the stored entity table, falling back to the dump.

    ``filter_ids`` prefilters to entities with one of the ids as a property or value; false positives may remain.
    """
    stored_entities = workspace.completed_stage("entities")
    if stored_entities is None:
        return parse_entity_facts(
            read_dump(workspace.spark, workspace.data_dir, filter_ids)
        )
    return extract_entity_facts(
        stored_entities.filter(may_reference_ids(filter_ids))
        if filter_ids
        else stored_entities
    )


def may_reference_ids(ids: Sequence[str]) -> Column:
    """Check whether a nested entity may have any of the given P or Q ids as a claim property or value."""
    pattern = "|".join([*ids, r"\\u00[35]"])
    return F.exists(
        "claims",
        lambda claim: claim["property"].isin(*ids)
        | claim["main_snak"]["value"].rlike(pattern),
    )


@tidy
def kb_dump_convert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Write the dump as a nested entity table, quarantine malformed lines, and return per-entity counts."""
    workspace = Workspace(spark, data_dir, out_dir)
    return count_entity_parts(
        convert_dump(workspace, workspace.table("entity_dump"), files)
    )


def convert_dump_file(
    spark: SparkSession,
    dump_file: str,
    out_dir: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Convert a dump from a plain or compressed text file; ``line_no`` is increasing but not consecutive.

    The lines are also written to the ``entity_dump`` table, so ``out_dir`` can be used as input to the other jobs.
    """
    workspace = Workspace(spark, out_dir, out_dir)
    lines = read_lines(spark, dump_file).select(
        F.monotonically_increasing_id().alias("line_no"), "line"
    )
    return count_entity_parts(
        convert_dump(workspace, workspace.store("entity_dump.parquet", lines), files)
    )


def kb_claim_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the claims into one scalar value per entity, property and position."""
    claims = read_facts(Workspace(spark, data_dir, out_dir)).select(
        "line_no", "id", F.inline("facts")
    )
    return claims.select("line_no", "property", "position", "id", "claim_rank", "value")


def kb_entity_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the cleaned labels (position 0) and aliases (from position 1) of all entities in `LANGUAGES`."""

    def build_language_names(language: Column) -> Column:
        def name_struct(position: Column, text: Column) -> Column:
            return F.struct(
                language.alias("language"),
                position.alias("position"),
                text.alias("name"),
            )

        label = F.array(name_struct(F.lit(0), F.col("labels")[language]))
        aliases = F.transform(
            F.col("aliases")[language],
            lambda alias, index: name_struct(index + 1, alias),
        )
        return flatten_arrays(
            F.array(F.when(F.map_contains_key("labels", language), label), aliases)
        )

    return (
        read_facts(Workspace(spark, data_dir, out_dir))
        .select(
            "line_no",
            "id",
            F.inline(
                F.flatten(F.transform(F.lit(list(LANGUAGES)), build_language_names))
            ),
        )
        .select(
            "line_no", "language", "position", "id", clean_label("name").alias("name")
        )
    )


def _get_top_publisher_id(workspace: Workspace) -> str | None:
    venues = read_facts(workspace, [PUBLISHER_PROPERTY])
    counts = (
        venues.select(F.explode(all_values("facts", PUBLISHER_PROPERTY)).alias("id"))
        .groupBy("id")
        .count()
    )
    top_publisher = counts.orderBy(F.desc("count"), "id").first()
    return top_publisher["id"] if top_publisher else None


def kb_entity_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    entity_id: str | None = None,
) -> DataFrame:
    """Export one complete entity as JSON, defaulting to the most frequently referenced publisher."""
    workspace = Workspace(spark, data_dir, out_dir)
    target_id = entity_id or _get_top_publisher_id(workspace)
    entities = workspace.completed_stage("entities")
    if entities is None:
        filter_ids = [target_id] if re.fullmatch("[PQ][0-9]+", target_id or "") else ()
        entities = parse_nested_entities(read_dump(spark, data_dir, filter_ids))
    entity = workspace.store("entity", entities.filter(F.col("id") == F.lit(target_id)))
    workspace.export("entity.json", entity, JSON_LINES, order=["line_no"])
    return count_entity_parts(entity)
