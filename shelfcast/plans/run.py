"""End-to-end pipeline from landing files to a validated warehouse and an evaluated model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans.build import build_all
from shelfcast.plans.ingest import LoadMode, ingest
from shelfcast.plans.train import train_baseline
from shelfcast.plans.verify import registry_passes, run_contracts
from shelfcast.quality.registry import load_registry
from shelfcast.session import run_concurrently
from shelfcast.sources.landing import ReadOptions
from shelfcast.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunSummary:
    """Metrics from each stage of a pipeline run."""

    files_loaded: int
    files_skipped: int
    raw_rows: int
    staging_rows: int
    fact_rows: int
    product_rows: int
    feature_rows: int
    contracts_passed: int
    registry_passed: bool
    n_train: int
    n_test: int
    mae: float
    rmse: float
    r2: float


def run_pipeline(
    spark: SparkSession,
    landing_folder: str,
    warehouse_folder: str,
    *,
    mode: str = LoadMode.SAFE,
    options: ReadOptions | None = None,
    registry: DataFrame | None = None,
) -> RunSummary:
    """Ingest files, build the warehouse, run data quality checks and train the baseline model.

    Rejected files, contract failures and registry mismatches are reported in the summary and do
    not fail the run. ``registry`` defaults to the one bundled with the package.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    registry_entries = load_registry(spark) if registry is None else registry
    load_result = ingest(warehouse, landing_folder, mode, options=options)
    row_counts = build_all(warehouse)
    contract_results, registry_passed, evaluation = run_concurrently(
        spark,
        lambda: run_contracts(warehouse),
        lambda: registry_passes(warehouse, registry_entries),
        lambda: train_baseline(warehouse).evaluation,
    )
    return RunSummary(
        files_loaded=load_result.files_loaded,
        files_skipped=load_result.files_skipped,
        raw_rows=row_counts.raw_rows,
        staging_rows=row_counts.staging_rows,
        fact_rows=row_counts.fact_rows,
        product_rows=row_counts.product_rows,
        feature_rows=row_counts.feature_rows,
        contracts_passed=sum(result.passed for result in contract_results),
        registry_passed=registry_passed,
        n_train=evaluation.n_train,
        n_test=evaluation.n_test,
        mae=evaluation.mae,
        rmse=evaluation.rmse,
        r2=evaluation.r2,
    )
