"""Evaluate the risk models on a readmission mart and publish the report."""

from pyspark.sql import DataFrame

from wardmetrics.plans.warehouse import Warehouse
from wardmetrics.risk.evaluation import evaluation_report, report_table
from wardmetrics.risk.features import modelling_rows

MODEL_REPORT = "readmission_model"


def publish_risk_report(mart_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Cross-validate both models, write the JSON report and return one row per model."""
    report = evaluation_report(modelling_rows(mart_df))
    warehouse.write_report(MODEL_REPORT, report)
    return report_table(warehouse.spark, report)
