"""Model predictions and their evaluation metrics on held-out data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quotemill.warehouse.environment import Warehouse
from quotemill.warehouse.layout import TableSpec

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions with model and baseline metrics. `scores` is small: one row, or one per fold."""

    predictions: DataFrame
    scores: DataFrame

    def reported(self, warehouse: Warehouse, model_name: str) -> DataFrame:
        """Write the scores to the `<model_name>_scores` audit table and return the predictions."""
        table = warehouse.table(
            TableSpec("audit", f"{model_name}_scores", dict(self.scores.dtypes))
        )
        table.overwrite(self.scores)
        for row in sorted(table.read().collect()):
            logger.info("%s: %s", table.name, row.asDict())
        return self.predictions
