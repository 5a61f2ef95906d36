"""Reading exported spreadsheets (grade sheets, reviews) as text tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gradelens.operators.reviews import MISSING_TOKENS, normalize_missing_cells
from gradelens.sources.tables import COURSE_REVIEWS, GRADE_SHEETS, load_table, new_output_dir, table_path


def read_raw_csv(spark: SparkSession, path: str, tokens=MISSING_TOKENS) -> DataFrame:
    """Read a CSV export with every column as text, as the spreadsheet reader does.

    Header names lose outer white space, quoted cells may span lines and hold doubled
    quotes, and every missing-value token (or an empty cell) becomes ''. Multi-line
    cells stop Spark from splitting a file, so convert large exports to Parquet once
    and run the jobs on that.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("multiLine", True).option("lineSep", "\n").option("quote", '"').option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    return normalize_missing_cells(raw, tokens)


def load_exports(spark: SparkSession, csv_dir: str, tables: Sequence[str] = (GRADE_SHEETS, COURSE_REVIEWS)) -> dict[str, DataFrame]:
    """Load the exports ``<table>.csv`` of a folder, each converted to Parquet once, in the shared folder.

    An export may be one file or a folder of files. A cell that spans lines keeps a file from being
    split, so each is read by one task; later jobs read the Parquet tables in parallel.
    """
    out = new_output_dir(spark, "exports")
    for table in tables:
        read_raw_csv(spark, f"{csv_dir.rstrip('/')}/{table}.csv").write.parquet(table_path(out, table))
    return {table: load_table(spark, out, table) for table in tables}
