"""DataFrame unions. Columns are matched by name, and missing columns are filled with nulls."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union all `dfs` by column name."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union all `dfs`, recording the name of each row's source DataFrame in `label_column`."""
    return union_all(
        *(df.select(lit(name).alias(label_column), "*") for name, df in dfs.items())
    )
