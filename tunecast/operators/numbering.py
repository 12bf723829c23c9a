"""Dense, ordered row numbers without a single-task window.

``Window.orderBy`` with no ``partitionBy`` moves every row into one task.  Here
the rows are range-partitioned on the sort key instead, sorted inside each
partition, and numbered in two steps: the position inside the partition (from
``monotonically_increasing_id``, which counts rows in partition order) plus the
number of rows in all earlier partitions.  Only one count per partition reaches
the offsets table, so its size is bounded by the partition count, not the data.
A key that holds a third of all rows simply spans several range partitions.
The numbered rows are checkpointed to the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunecast.session import sync_checkpoint_dir

_PID, _MONO, _N, _OFF = "_nr_pid", "_nr_mono", "_nr_count", "_nr_offset"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def number_rows(df: DataFrame, order: list[Column | str], id_col: str = "row_index",
                start: int = 0, num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start, start + 1, … in ``order``.

    The numbering is a global row number in that order; give the order a total
    tie-break when the assignment of ids to tied rows must be repeatable.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    n = _partitions(df, num_partitions)
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_MONO, F.monotonically_increasing_id()))
    # Range bounds come from a sample whose rows depend on shuffle fetch
    # order, so two evaluations may partition differently.  A reliable
    # checkpoint freezes one partitioning (and survives executor loss) before
    # it is read twice: once for the counts, once for the ids.
    sync_checkpoint_dir(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_N))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_OFF))
    # One row per partition: a size bound that does not grow with the data.
    numbered = ranged.join(F.broadcast(offsets), _PID)
    local = F.col(_MONO) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (numbered
            .withColumn(id_col, (F.col(_OFF) + local + F.lit(start)).cast("long"))
            .drop(_PID, _MONO, _OFF))
