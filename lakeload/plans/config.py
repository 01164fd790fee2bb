"""Batch configuration from the landing zone's configuration tables.

``containers`` pairs staging and target roots by ``container_key``; ``load_specs`` holds one row
per configured table. A batch is the specs sharing a ``batch_name``. Configuration is a few rows
per table, so it is collected to the driver, which runs the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.plans.ingest import BatchConfig, TableLocation, TableSpec


def identity(uri: str) -> str:
    return uri


def batch_config(
    load_specs: DataFrame,
    containers: DataFrame,
    batch_name: str,
    relocate: Callable[[str], str] = identity,
    run_by: str = "lakeload",
    fail_on_header_conflict: bool = True,
    one_line_records: Collection[str] = (),
) -> BatchConfig:
    """The tables of one batch, in ``spec_id`` order, with their staging and target roots.

    ``relocate`` maps a configured root URI to where it is reachable from this cluster (a mount
    point, another scheme). A spec whose container has no target root gets ``target_root`` None
    and fails when loaded. CSV fields may hold line breaks, so a CSV file is read by one task; name the source
    tables that never have any in ``one_line_records``, and their files are split over many.
    """
    specs = load_specs.where(F.col("batch_name") == batch_name).orderBy("spec_id").collect()
    roots = {}
    for r in containers.where(F.col("role").isin("staging", "target")).collect():
        roots.setdefault((r.container_key, r.role), r.root_path)
    tables = []
    for s in specs:
        staging = roots.get((s.container_key, "staging"))
        target = roots.get((s.container_key, "target"))
        spec = TableSpec(
            source_table=s.source_table,
            target_table=s.target_table,
            format=s.format,
            load_type=s.load_type,
            key_column=s.key_column,
            source_system=s.source_system,
            source_database=s.source_database,
            target_system=s.target_system,
            target_database=s.target_database,
            task_name=s.task_name,
            fail_on_header_conflict=fail_on_header_conflict,
            retention_hours=s.retention_hours,
            options={"multiLine": "false"} if s.source_table in one_line_records else {},
        )
        tables.append(
            TableLocation(
                spec,
                relocate(staging) if staging else relocate(f"missing://{s.container_key}/"),
                relocate(target) if target else None,
            )
        )
    desc = specs[0].batch_desc if specs else None
    return BatchConfig(batch_name=batch_name, tables=tables, run_by=run_by, batch_desc=desc)
