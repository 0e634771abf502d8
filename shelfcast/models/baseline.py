"""Training, evaluation and reporting for the baseline linear model."""

import dataclasses
import json
import math
from collections.abc import Sequence
from datetime import date
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.design import BASELINE_PREDICTORS, TARGET
from shelfcast.models.diagnostics import MIN_DATES, history_profile
from shelfcast.models.linear import LinearModel
from shelfcast.models.metrics import regression_metrics
from shelfcast.models.split import RANDOM, split_by_time
from shelfcast.session import run_concurrently, create_small_df

METRIC_DECIMAL_PLACES = 4

_LIMITATIONS = {
    "No tuning": "one unpenalised fit, with nothing searched or selected.",
    "Single-day data": "there is no later period to hold out, so rows were split at random.",
    "Limited temporal data": "less than a week of dates cannot show any pattern over time.",
    "Minimal feature set": "few predictors, and none for season, promotions or stock levels.",
    "Not for production": "the predictors contain the day's own sales, so the errors flatter it.",
}


@dataclasses.dataclass(frozen=True)
class Evaluation:
    """Test-set metrics and metadata about the dataset and split."""

    mae: float
    rmse: float
    r2: float
    n_train: int
    n_test: int
    n_features: int
    feature_columns: list[str]
    split_method: str
    date_range_start: date
    date_range_end: date
    distinct_dates: int
    warning: list[str] | None

    def to_json(self) -> str:
        """Serialise all fields to standard JSON, with ISO dates and null for a NaN R-squared."""
        record = dataclasses.asdict(self) | (
            {"r2": None} if math.isnan(self.r2) else {}
        )
        return json.dumps(record, indent=2, default=date.isoformat)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the evaluation as a single-row DataFrame."""
        return create_small_df(
            spark,
            [dataclasses.astuple(self)],
            "mae double, rmse double, r2 double, n_train bigint, n_test bigint, n_features int, "
            "feature_columns array<string>, split_method string, date_range_start date, "
            "date_range_end date, distinct_dates bigint, warning array<string>",
        )


class ReportItem(NamedTuple):
    """One line of the model report."""

    section: str
    item: str
    value: str | float | None = None

    def markdown(self) -> str:
        """Render the item as a Markdown bullet, including the explanation for a limitation."""
        detail = _LIMITATIONS.get(self.item, self.value)
        return f"- {self.item}" if detail is None else f"- {self.item}: {detail}"


@dataclasses.dataclass(frozen=True)
class Baseline:
    """A fitted baseline model with its evaluation and dataset statistics."""

    model: LinearModel
    evaluation: Evaluation
    distinct_products: int
    distinct_countries: int

    def report_items(self) -> list[ReportItem]:
        """Return the items of all six report sections, in order."""
        evaluation = self.evaluation
        limitation_flags = {
            "Single-day data": evaluation.split_method == RANDOM,
            "Limited temporal data": evaluation.distinct_dates < MIN_DATES,
        }
        sections = {
            "Model": {"Type": "linear regression", "Target variable": TARGET},
            "Features": dict.fromkeys(evaluation.feature_columns),
            "Data": {
                "Total rows": evaluation.n_train + evaluation.n_test,
                "Date range": f"{evaluation.date_range_start} to {evaluation.date_range_end}",
                "Distinct dates": evaluation.distinct_dates,
                "Distinct products": self.distinct_products,
                "Distinct countries": self.distinct_countries,
            },
            "Train/test split": {
                "Method": evaluation.split_method,
                "Train rows": evaluation.n_train,
                "Test rows": evaluation.n_test,
            },
            "Metrics": {
                "MAE": evaluation.mae,
                "RMSE": evaluation.rmse,
                "R-squared": evaluation.r2,
            },
            "Limitations": {
                name: None for name in _LIMITATIONS if limitation_flags.get(name, True)
            },
        }
        return [
            ReportItem(section, item, value)
            for section, items in sections.items()
            for item, value in items.items()
        ]

    def report_frame(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame with separate text and numeric value columns."""
        rows = (
            (
                item_no,
                section,
                item,
                *((value, None) if isinstance(value, str) else (None, value)),
            )
            for item_no, (section, item, value) in enumerate(
                self.report_items(), start=1
            )
        )
        schema = "item_no int, section string, item string, value_text string, value_number double"
        return create_small_df(spark, rows, schema)

    def report_markdown(self) -> str:
        """Render the report as a Markdown document."""
        blocks = ["# Baseline demand model"]
        for section, items in groupby(
            self.report_items(), key=lambda item: item.section
        ):
            blocks += [f"## {section}", "\n".join(item.markdown() for item in items)]
        return "\n\n".join(blocks) + "\n"


def fit_and_evaluate(
    features_df: DataFrame, predictors: Sequence[str] = BASELINE_PREDICTORS
) -> Baseline:
    """Train on the earlier dates of a materialised feature table and evaluate on the later ones."""
    split = split_by_time(features_df)
    model, profile = run_concurrently(
        features_df.sparkSession,
        lambda: LinearModel.fit(split.train, predictors),
        history_profile(features_df).first,
    )
    scored_df = split.test.select(TARGET, model.prediction().alias("prediction"))
    n_test, *metrics = scored_df.agg(
        F.count("*"), *regression_metrics(F.col("prediction"))
    ).first()
    evaluation = Evaluation(
        *(round(metric, METRIC_DECIMAL_PLACES) for metric in metrics),
        n_train=model.n_train,
        n_test=n_test,
        n_features=len(predictors),
        feature_columns=list(predictors),
        split_method=profile.split_method,
        date_range_start=profile.date_range_start,
        date_range_end=profile.date_range_end,
        distinct_dates=profile.distinct_dates,
        warning=profile.warning,
    )
    return Baseline(
        model, evaluation, profile.distinct_products, profile.distinct_countries
    )
