"""DataFrame helpers for partitioning, materialisation and avoiding recomputation."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, col, inline, struct

from listing_ledger.sources.folders import create_scratch_folder, get_shared_root


def quoted(name: str) -> Column:
    """Return a backtick-quoted column reference, so the name may contain special characters."""
    return col("`" + name.replace("`", "``") + "`")


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input that has fewer partitions than cores, ahead of expensive per-row work.

    Large inputs already have at least one partition per core and are not shuffled. Pass high-cardinality ``keys``
    if available: without them, round-robin repartitioning sorts each input partition to keep retries deterministic.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def with_columns_computed_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown inlines a projected expression into the filter, so a column used in a filter would be
    evaluated twice. Filters on the output of a generator are not pushed down.
    """
    return rows.select(
        "*", inline(array(struct(*(c.alias(name) for name, c in columns.items()))))
    )


def checkpoint_frame(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet and read it back.

    This is slightly slower than :func:`checkpoint_frame`, but allows column pruning and gives Spark accurate size
    statistics. A checkpoint inherits a size estimate, which grows without bound in iterative self-joins.
    """
    path = (create_scratch_folder(rows.sparkSession, "stored") / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint with :func:`checkpoint_frame` and collect aggregate metrics in the same pass."""
    observed, observation = _observe(rows, metrics)
    return checkpoint_frame(observed), observation.get


def materialise_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialise with :func:`stored` and collect aggregate metrics in the same pass."""
    observed, observation = _observe(rows, metrics)
    return stored(observed), observation.get


def _observe(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )
