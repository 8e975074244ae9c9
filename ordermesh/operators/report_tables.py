"""Materialize reports as tables in the store or graph they are computed from."""

import hashlib
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from ordermesh.sources.warehouse import Warehouse

# A report takes a SparkSession, the root path of a store or graph, and keyword parameters.
Report = Callable[..., DataFrame]

_FOLDER = "reports/"


def report_table(report: Report, parameters: Mapping[str, object]) -> str:
    """Return the table name for a report. Each parameter combination gets its own table."""
    if not parameters:
        return f"{_FOLDER}{report.__name__}"
    params_hash = hashlib.sha256(repr(sorted(parameters.items())).encode()).hexdigest()[
        :16
    ]
    return f"{_FOLDER}{report.__name__}-{params_hash}"


def write_reports(
    warehouse: Warehouse, reports: Mapping[Report, Mapping[str, object]]
) -> dict[str, DataFrame]:
    """Run and write each report with its parameters, and return the tables by report name.

    Reports are written concurrently and committed together. Each keeps its own schema, and row
    order is preserved across its numbered files. Reruns skip the write until the data changes.
    """
    tables = {
        report: report_table(report, parameters)
        for report, parameters in reports.items()
    }
    data_version = sum(
        not batch_id.startswith(_FOLDER) for batch_id in warehouse.batches
    )
    batch_id = f"{'+'.join(tables.values())}@{data_version}"
    if batch_id not in warehouse.batches:
        with warehouse.batch(batch_id) as batch:
            for report, table in tables.items():
                batch.replace(
                    table, report(warehouse.spark, warehouse.root, **reports[report])
                )
    return {report.__name__: warehouse[table] for report, table in tables.items()}
