"""Update journal subject weights incrementally, one batch (``delivery``) at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.operators.checks import DataCheckError
from citeloom.operators.groups import with_group_share
from citeloom.plans.journals.profiles import filter_journal_papers
from citeloom.sources.filesystem import SharedPath
from citeloom.sources.scratch import create_scratch_folder
from citeloom.sources.workspace import Workspace

COUNTS_SCHEMA = "journal_id string, subject_id bigint, n_tags bigint, last_created date"
WEIGHTS_SCHEMA = "journal_id string, subject_id bigint, n_tags bigint, weight double, last_created date"
UNDATED = "undated"


def count_tags(papers: DataFrame, tags: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the tag count and latest ``created_date`` per journal, subject and any extra grouping keys."""
    return (
        filter_journal_papers(papers)
        .join(tags, "paper_id")
        .groupBy("journal_id", "subject_id", *extra_keys)
        .agg(F.count("*").alias("n_tags"), F.max("created_date").alias("last_created"))
    )


class WeightTable:
    """Versioned weights table, with one snapshot directory ``<number>_<batch_id>_<n_papers>`` per applied batch.

    A snapshot is committed only once its ``_SUCCESS`` marker exists, so merging and recording a batch is atomic,
    and an interrupted run leaves the previous snapshot as the current version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = [
            name
            for name in SharedPath(spark, path).children()
            if SharedPath(spark, f"{path}/{name}/_SUCCESS").exists()
        ]

    def applied(self) -> dict[str, int]:
        """Return the paper count of each applied batch, in merge order."""
        version_parts = (
            version.partition("_")[2].rpartition("_") for version in self._versions
        )
        return {batch_id: int(n_papers) for batch_id, _, n_papers in version_parts}

    def read(self) -> DataFrame:
        latest_paths = [f"{self.path}/{version}" for version in self._versions[-1:]]
        return self.spark.read.schema(WEIGHTS_SCHEMA).parquet(*latest_paths)

    def apply(self, batch_id: str, n_papers: int, counts: DataFrame) -> None:
        """Merge a batch's `count_tags` output, unless the batch has already been applied."""
        if batch_id in self.applied():
            return
        merged = (
            counts.unionByName(self.read().drop("weight"))
            .groupBy("journal_id", "subject_id")
            .agg(
                F.sum("n_tags").alias("n_tags"),
                F.max("last_created").alias("last_created"),
            )
        )
        version = f"{len(self._versions):06d}_{batch_id}_{n_papers}"
        weights = with_group_share(merged, ["journal_id"], "n_tags", "weight")
        weights.write.mode("overwrite").parquet(f"{self.path}/{version}")
        self._versions.append(version)


def journal_weights_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the catalog into the stored weights, one year of ``created_date`` at a time, undated papers last.

    Years applied by an earlier run are skipped. Raises `DataCheckError` if the paper count of one has since changed.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    table = WeightTable(spark, workspace.path("journal_weights"))
    batch_col = F.coalesce(F.date_format("created_date", "yyyy"), F.lit(UNDATED))
    papers = workspace.table("papers").withColumn("delivery", batch_col)
    applied = table.applied()
    batch_sizes = dict(sorted(papers.groupBy("delivery").count().collect()))
    if changed := [
        batch_id
        for batch_id, n_papers in batch_sizes.items()
        if applied.get(batch_id, n_papers) != n_papers
    ]:
        raise DataCheckError(
            f"deliveries have changed since they were applied: {', '.join(changed)}"
        )

    # Stage the counts for all pending batches in a single scan of the large tables.
    staging_dir = create_scratch_folder(spark)
    counts = count_tags(
        papers.filter(~batch_col.isin(list(applied))),
        workspace.table("paper_subjects"),
        "delivery",
    )
    counts.write.mode("append").partitionBy("delivery").parquet(staging_dir)
    partitions = SharedPath(spark, staging_dir).children()
    for batch_id, n_papers in batch_sizes.items():
        batch_paths = [
            f"{staging_dir}/{partition}"
            for partition in partitions
            if partition == f"delivery={batch_id}"
        ]
        table.apply(
            batch_id, n_papers, spark.read.schema(COUNTS_SCHEMA).parquet(*batch_paths)
        )
    return table.read()
