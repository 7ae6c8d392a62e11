"""Store the rows rejected during a load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.operators.joins import lookup_join
from quayside.prescriptions import tables
from quayside.prescriptions.kinds import FILE_KEY, FileKind, MonthlyFile
from quayside.sources.tables import create_literal_df
from quayside.sources.warehouse import Warehouse


def store_rejects(
    warehouse: Warehouse, kind: FileKind, rows: DataFrame, files: Sequence[MonthlyFile]
) -> None:
    """Overwrite the rejected rows of the given file versions, leaving other versions unchanged."""
    columns = {**FILE_KEY, "file_name": "string"}
    file_names_df = create_literal_df(
        warehouse.spark, columns, ((*f.key, f.file_name) for f in files)
    )
    rejected_df = lookup_join(rows, file_names_df, list(FILE_KEY))
    warehouse.replace_partitions(
        tables.REJECTED_ROWS[kind], rejected_df, [file.key for file in files]
    )
