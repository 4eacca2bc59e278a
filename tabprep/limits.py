"""Size limits, each configurable through the Spark session conf.

The first three are thresholds at which operators switch from a direct plan to a partitioned one; they never affect
results. The rest cap what every executor holds in memory: a job that exceeds one fails with the setting's name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the effective limit for the Spark session of ``df``."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))

    def require(self, df: DataFrame, count: int, description: str) -> None:
        if count > self.of(df):
            raise ValueError(
                f"too many {description}: {self.setting} allows {self.of(df)}"
            )


# Maximum rows per key that a single task sorts or joins; these operations can spill to disk.
TASK_ROWS = Limit("spark.tabprep.taskRows", 1_000_000)

# Maximum rows per group that a single task holds in memory.
GROUP_ROWS = Limit("spark.tabprep.groupRows", 131_072)

# Maximum measured size of a broadcast table.
BROADCAST_BYTES = Limit("spark.tabprep.broadcastBytes", 64 * 1024 * 1024)

# Maximum number of models per job, values in their tree nodes, classes per model, and column rules.
MAX_MODELS = Limit("spark.tabprep.maxModels", 1_000)
MAX_NODE_VALUES = Limit("spark.tabprep.maxNodeValues", 200_000_000)
MAX_CLASSES = Limit("spark.tabprep.maxClasses", 10_000)
MAX_RULES = Limit("spark.tabprep.maxRules", 10_000)

# GROUP_ROWS applies up to this many columns; wider groups get a proportionally lower row limit.
_REFERENCE_ROW_WIDTH = 32


def group_rows(df: DataFrame, n_columns: int) -> int:
    """Return the maximum number of rows with ``n_columns`` columns that a single task holds in memory."""
    return (
        GROUP_ROWS.of(df) * _REFERENCE_ROW_WIDTH // max(n_columns, _REFERENCE_ROW_WIDTH)
    )
