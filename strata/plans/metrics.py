"""Runtime metrics collected during a write, avoiding a second pass over the data."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count


class MetricsObserver:
    """Collect aggregate metrics on ``frame``, available after the first action that uses it.

    The row count is always included as ``rows``. A stage retried after executor loss may be
    counted again, so use counts only for logging and sizing. Sets, min/max values and emptiness
    checks are exact.
    """

    def __init__(self, df: DataFrame, **aggregates: Column):
        self._observation = Observation()
        metrics = {"rows": count("*"), **aggregates}
        self.frame = df.observe(
            self._observation, *[c.alias(n) for n, c in metrics.items()]
        )

    def get(self, name: str = "rows", if_empty: Any = 0) -> Any:
        # Spark reports no metrics for a plan branch that was pruned as empty.
        if self._observation._jo.getRow().length() == 0:
            return if_empty
        return self._observation.get[name]
