"""Jobs over the raw follow-up export and the run audit log."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import audit as AU
from cohortlens.operators.audit import step_entries
from cohortlens.session import new_run_folder
from cohortlens.sources import upload as U
from cohortlens.sources.outputs import write_outputs
from cohortlens.sources.tables import read_table


def load_upload(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Load the raw export into the response store at ``store`` and return the export's valid rows.

    Lines that the store holds already are not added again. Beside the store's
    ``responses``, the invalid lines and an audit entry are kept for every load.
    """
    run = uuid4().hex
    load = U.ingest(read_table(spark, data_dir, "followup_upload"))
    U.append_new(load.responses, f"{store}/responses")
    write_outputs({
        "quarantine": load.quarantine,
        "audit": step_entries(run, "ingest", {"upload": (load.counts, {
            "rows_in": F.col("rows_read"), "rows_out": F.col("rows_kept"),
            "metric": F.concat(F.lit("quarantined="), F.col("rows_quarantined").cast("string"))})}),
    }, f"{store}/loads/{run}", run_id=run)
    return load.responses


def ingest_followup_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed wave-3 responses from the raw export, loaded into a new store; invalid lines are left out."""
    return load_upload(spark, data_dir, new_run_folder(spark, "followup_store"))


def upload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines rejected at load with the first failing field and its raw text."""
    return U.ingest(read_table(spark, data_dir, "followup_upload")).quarantine


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit entries per phase and overall, with agents, runs and time span."""
    return AU.audit_summary(read_table(spark, data_dir, "audit_log"))


def audit_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit log with one detail_<key> column per details key."""
    return AU.audit_wide(read_table(spark, data_dir, "audit_log"))


def gate_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phases of each run that went ahead without the approval that the gate before them asks for."""
    return AU.gate_compliance(read_table(spark, data_dir, "audit_log"))
