"""Resumable end-to-end pipeline from a CSV extract to marts and reports."""

import logging
from dataclasses import dataclass
from json import JSONDecodeError

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, to_json, xxhash64

from wardmetrics.operators.frames import literal_table, row_counts, union_all
from wardmetrics.plans.build import (
    BUILT_TABLES,
    READMISSIONS,
    Build,
    raise_on_check_failures,
)
from wardmetrics.plans.load import EXTRACT_TABLES, load_extract
from wardmetrics.plans.model import MODEL_REPORT, publish_risk_report
from wardmetrics.plans.reconcile import RECONCILIATION_REPORT, reconcile_extract
from wardmetrics.plans.warehouse import MARTS, RAW, Warehouse
from wardmetrics.rules import DEFAULT_RULES, Rules
from wardmetrics.sources.csv_extract import CsvExtract

logger = logging.getLogger(__name__)

STAGES = ("load", "build", "reconcile", "model")
PROGRESS_REPORT = "refresh_progress"


@dataclass(frozen=True)
class Refresh:
    """A four-stage pipeline that refreshes a warehouse from a CSV folder.

    Stages share data only through persisted outputs, so each can be run on its own. In ``strict``
    mode, a failed data check fails the build stage instead of only logging a warning.
    """

    csv_dir: str
    warehouse: Warehouse
    code_lists: DataFrame
    rules: Rules = DEFAULT_RULES
    strict: bool = False

    def run(self, stop_after: str = STAGES[-1]) -> list[str]:
        """Run the stages in order, stopping on failure, and return the names of those run.

        If the previous run had the same inputs and did not finish, resume where it stopped. If the
        inputs changed or the previous run completed, restart from the load stage.
        """
        fingerprint = self._inputs()
        pending_stages = STAGES[
            self._resume_point(fingerprint) : STAGES.index(stop_after) + 1
        ]
        for stage in pending_stages:
            self._record_progress(fingerprint, STAGES.index(stage))
            self._run(stage)
            self._record_progress(fingerprint, STAGES.index(stage) + 1)
        return list(pending_stages)

    def run_stage(self, stage: str) -> DataFrame:
        """Run a single stage and return its summary. Earlier runs can no longer be resumed."""
        self._record_progress(None, 0)
        return self._run(stage)

    def outputs(self) -> DataFrame:
        """Return each table's row count and each report's main count for a completed refresh."""
        warehouse = self.warehouse
        tables_by_stage = {
            "load": {
                f"raw_{name}": warehouse[RAW][f"raw_{name}"] for name in EXTRACT_TABLES
            },
            "build": {
                table.name: warehouse[table.layer][table.name] for table in BUILT_TABLES
            },
        }
        checks = warehouse.read_report(RECONCILIATION_REPORT)["checks"]
        report_rows = [
            (
                "reconcile",
                RECONCILIATION_REPORT,
                sum(check["passed"] for check in checks),
            ),
            ("model", MODEL_REPORT, warehouse.read_report(MODEL_REPORT)["index_stays"]),
        ]
        count_dfs = (
            row_counts(tables, "output_name").withColumn("stage", lit(stage))
            for stage, tables in tables_by_stage.items()
        )
        schema = "stage string, output_name string, row_count bigint"
        return union_all(
            [literal_table(warehouse.spark, report_rows, schema), *count_dfs]
        )

    def _run(self, stage: str) -> DataFrame:
        logger.info("Starting stage %s", stage)
        match stage:
            case "load":
                return load_extract(self.csv_dir, self.warehouse)
            case "build":
                return self._build()
            case "reconcile":
                return reconcile_extract(self.csv_dir, self.warehouse)
            case "model":
                return publish_risk_report(
                    self.warehouse[MARTS][READMISSIONS.name], self.warehouse
                )
        raise ValueError(f"Unknown stage {stage}; the stages are {', '.join(STAGES)}")

    def _build(self) -> DataFrame:
        raw_layer = self.warehouse[RAW]
        build = Build(
            raw_layer, self.code_lists, self.warehouse, self.rules, self.strict
        ).run()
        if self.strict:
            raise_on_check_failures(build.failures)
        return build.summary()

    def _inputs(self) -> dict:
        """Return a serializable fingerprint of all inputs that affect the result."""
        row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38,0)")
        return {
            "csv_files": CsvExtract(self.warehouse.spark, self.csv_dir).fingerprint(
                EXTRACT_TABLES
            ),
            "code_lists": str(self.code_lists.agg(F.sum(row_hash)).first()[0]),
            "rules": repr(self.rules),
            "strict": self.strict,
        }

    def _record_progress(self, fingerprint: dict | None, completed_count: int) -> None:
        progress = {"inputs": fingerprint, "finished": STAGES[:completed_count]}
        self.warehouse.write_report(PROGRESS_REPORT, progress)

    def _resume_point(self, fingerprint: dict) -> int:
        try:
            progress = self.warehouse.read_report(PROGRESS_REPORT)
        except JSONDecodeError:
            logger.warning(
                "The last run stopped while recording its progress; starting again"
            )
            return 0
        if (
            progress is None
            or progress["inputs"] != fingerprint
            or STAGES[-1] in progress["finished"]
        ):
            return 0
        return len(progress["finished"])
