"""Author records from external sources: the person-id register, a publisher and labelled sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.names import NameKeyColumns, with_name_keys
from citeloom.functions.values import is_present, text_or_null
from citeloom.operators.groups import deduplicate_by_key

RECORD_NAME = NameKeyColumns("record_")


def record_name() -> Column:
    return F.concat_ws(" ", "first_name", "last_name")


def _select_with_name_keys(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select distinct combinations of ``columns`` and the author name, then replace the name with its keys."""
    distinct_records = records.select(*columns, record_name().alias("_name")).distinct()
    return with_name_keys(distinct_records, "_name", RECORD_NAME).drop("_name")


def is_person_id_record() -> Column:
    return (
        (F.col("source") == "person_file") & is_present("doi") & is_present("person_id")
    )


def get_person_id_records(records: DataFrame) -> DataFrame:
    """Return the person-id register records that have a DOI and a person id."""
    valid_records = records.filter(is_person_id_record())
    return _select_with_name_keys(
        valid_records, "record_id", F.lower("doi").alias("doi"), "person_id"
    )


def get_publisher_records(records: DataFrame) -> DataFrame:
    return records.filter(F.col("source") == "publisher")


def get_account_records(records: DataFrame) -> DataFrame:
    """Return the publisher records that have a DOI and an account id."""
    return _select_with_name_keys(
        get_publisher_records(records).filter(
            is_present("doi") & is_present("account_id")
        ),
        "record_id",
        F.lower("doi").alias("doi"),
        "account_id",
        text_or_null("person_id").alias("record_person_id"),
    )


def get_signatures(records: DataFrame) -> DataFrame:
    """Return the records of the labelled sets, deduplicated by ``record_id``."""
    return deduplicate_by_key(
        records.filter(F.col("source").startswith("set_")), "record_id"
    )
