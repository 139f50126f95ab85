"""How rows are laid out over the tasks of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame


#: Rows that one task takes at most, where their number is known.
TASK_ROWS = 500_000


def spread(rows: DataFrame, keys: list[str], n_rows: int = 0) -> DataFrame:
    """Deal rows by key over all shuffle partitions, or over more if ``n_rows`` are too many for these.

    Adaptive execution sizes tasks by compressed bytes. Rows that compress well, such as
    grids and exports, would come in few tasks that each hold very many of them.
    """
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // TASK_ROWS))
    return rows.repartition(tasks, *keys)
