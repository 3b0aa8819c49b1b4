"""Model evaluation against a baseline."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Predictions:
    """Rows with a nullable ``actual`` value, the model's ``predicted`` value and a simple ``baseline`` prediction."""

    rows: DataFrame

    def accuracy(self) -> DataFrame:
        return self._score("accuracy", "int({} <=> actual)")

    def mean_absolute_error(self) -> DataFrame:
        return self._score("mean_absolute_error", "abs({} - actual)")

    def _score(self, metric: str, sql_template: str) -> DataFrame:
        return self.rows.filter("actual IS NOT NULL").selectExpr(
            f"'{metric}' AS metric",
            "count(*) AS n_rows",
            f"avg({sql_template.format('predicted')}) AS model",
            f"avg({sql_template.format('baseline')}) AS baseline",
        )
