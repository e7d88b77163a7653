"""Tables written between two steps of one job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowlens.session import new_run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then neither repeat the work nor depend on the executors
    that did it: a lost executor costs only its running tasks.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
