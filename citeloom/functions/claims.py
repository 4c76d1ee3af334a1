"""Column expressions for querying a knowledge-base entity's flattened array of claims."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeloom.functions.values import ColumnOrName, to_column

INSTANCE_OF = "P31"


def snak_value(snak: Column) -> Column:
    """Extract a snak's value as a string. For JSON objects, use ``id``, falling back to ``text`` and then null."""
    value = snak["value"]
    is_object = value.startswith("{") & ~snak["value_type"].eqNullSafe("string")
    id_or_text = F.coalesce(
        F.get_json_object(value, "$.id"), F.get_json_object(value, "$.text")
    )
    return F.when(is_object, id_or_text).otherwise(value)


def simplify_claims(claims: ColumnOrName) -> Column:
    """Project each claim to its property, position, rank and scalar value, as expected by the functions below."""
    return F.transform(
        claims,
        lambda claim: F.struct(
            claim["property"].alias("property"),
            claim["position"].alias("position"),
            claim["rank"].alias("claim_rank"),
            snak_value(claim["main_snak"]).alias("value"),
        ),
    )


def _property_values(claims: ColumnOrName, property_id: str) -> Column:
    return F.filter(claims, lambda claim: claim["property"] == property_id)["value"]


def first_value(claims: ColumnOrName, property_id: str) -> Column:
    """Return the value of the property's first claim, even if it is null."""
    return F.get(_property_values(claims, property_id), 0)


def all_values(claims: ColumnOrName, property_id: str) -> Column:
    """Return the property's non-null values, preserving order and duplicates."""
    return F.array_compact(_property_values(claims, property_id))


def has_any_property(claims: ColumnOrName, property_ids: Sequence[str]) -> Column:
    """Check whether the entity has a claim for any of the properties, including claims with a null value."""
    return F.exists(
        to_column(claims)["property"],
        lambda property_id: property_id.isin(*property_ids),
    )


def is_instance_of(claims: ColumnOrName, class_ids: Sequence[str]) -> Column:
    """Check whether the entity is an instance of any of the given classes."""
    return F.exists(
        all_values(claims, INSTANCE_OF), lambda class_id: class_id.isin(*class_ids)
    )
