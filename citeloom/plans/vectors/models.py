"""Import and validate vectors of any dimension from external models."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.values import is_finite, length_or_zero, let, or_false
from citeloom.functions.vectors import is_valid_vector, unit
from citeloom.operators.joins import union_all
from citeloom.plans.library.records import deduplicate_papers
from citeloom.sources.tables import table_path
from citeloom.sources.workspace import Workspace


def _normalize_vector(vector: Column) -> Column:
    """L2-normalize a vector, first dividing by its largest absolute value to avoid overflow and underflow."""
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return let(
        let(max_abs, lambda scale: F.transform(vector, lambda x: x / scale)), unit
    )


def validate_vectors(delivered: DataFrame) -> DataFrame:
    """Validate (id, vector) rows, returning the most common ``dimension``, a ``status`` and the ``unit_vector``."""
    df = delivered.toDF("entity_id", "vector").withColumn(
        "vector", F.col("vector").cast("array<double>")
    )
    vector = F.col("vector")
    length = length_or_zero("vector")
    length_counts = df.filter(length > 0).groupBy(length.alias("length")).count()
    most_common = length_counts.orderBy(F.desc("count"), F.desc("length")).first()
    dimension = F.lit(most_common and most_common.length).cast("int")
    status = (
        F.when(length == 0, "missing")
        .when(length != dimension, "wrong_length")
        .when(~or_false(F.forall(vector, is_finite)), "not_finite")
        .when(F.forall(vector, lambda x: x == 0), "zero")
        .otherwise("ok")
    )
    return df.withColumn("status", status).select(
        F.col("entity_id").cast("string"),
        dimension.alias("dimension"),
        "status",
        F.when(F.col("status") == "ok", _normalize_vector(vector)).alias("unit_vector"),
    )


def _import_model_vectors(
    work: Workspace, model: str, delivered: DataFrame
) -> DataFrame:
    with_status = validate_vectors(delivered).select(F.lit(model).alias("model"), "*")
    valid_vectors = work.store(f"models/{model}", with_status.filter("status = 'ok'"))
    return valid_vectors.union(
        work.store(f"rejected/models/{model}", with_status.filter("status != 'ok'"))
    )


def import_model_vectors(
    spark: SparkSession,
    table: str,
    id_column: str,
    vector_column: str,
    model: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Normalize the vectors in a Parquet table, write them to ``models/<model>``, and quarantine invalid rows.

    Pass that directory as ``model_table`` to the embedding export, field classifier or neighbour search.
    """
    return _import_model_vectors(
        Workspace(spark, None, out_dir),
        model,
        spark.read.parquet(table).select(id_column, vector_column),
    )


def model_vector_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the catalog, library and ``embeddings`` table vectors as models ``catalog``, ``library`` and ``wide``."""
    workspace = Workspace(spark, data_dir, out_dir)
    models = {
        "catalog": workspace.table("papers").select("paper_id", "paper_vector"),
        "library": deduplicate_papers(workspace.table("library_papers")).select(
            "library_id", "embedding"
        ),
        "wide": spark.read.parquet(table_path(data_dir, "embeddings")).select(
            "vec_id", "embedding"
        ),
    }
    return union_all(
        workspace.side_by_side(
            *(
                partial(_import_model_vectors, workspace, *model)
                for model in models.items()
            )
        )
    )


def with_model_vectors(
    df: DataFrame, join_key: str, vector_col: str, model_table: str | None
) -> DataFrame:
    """Return rows with a valid ``vector_col``, taken from ``model_table`` by ``join_key`` if a table is given."""
    if not model_table:
        return df.filter(is_valid_vector(vector_col))
    entity_id = (
        F.col("entity_id").try_cast(df.schema[join_key].dataType).alias(join_key)
    )
    model_vectors = df.sparkSession.read.parquet(model_table).select(
        entity_id, F.col("unit_vector").alias(vector_col)
    )
    return df.drop(vector_col).join(model_vectors, join_key)
