"""Physical sort order of stored tables, used for data skipping."""

from pyspark.sql import DataFrame

from wardlake.schema import ADMISSIONS
from wardlake.sources.store import TableStore

# Sort columns per table. The key comes last so that a high-volume date is split across multiple files.
TABLE_SORT_COLUMNS = {ADMISSIONS.name: ("admission_date", ADMISSIONS.key)}


def sort_for_write(table_name: str, df: DataFrame) -> DataFrame:
    """Sort rows by the table's sort columns, if any, so that filters can skip most files using their statistics."""
    return (
        df.orderBy(*TABLE_SORT_COLUMNS[table_name])
        if table_name in TABLE_SORT_COLUMNS
        else df
    )


def sort_adopted_admissions(warehouse: TableStore) -> None:
    """Rewrite admissions in date order if the table has external files. Warehouse-written files are already sorted."""
    table = warehouse.snapshot().tables.get(ADMISSIONS.name)
    if table and not all(path.startswith(f"{warehouse.root}/") for path in table.paths):
        with warehouse.change() as txn:
            txn.replace(
                ADMISSIONS.name, sort_for_write(ADMISSIONS.name, txn[ADMISSIONS.name])
            )
