"""CSV export of scouting reports."""

from pyspark.sql import DataFrame

# Spark would otherwise trim names and escape quotes with a backslash, which spreadsheets misread.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report(df: DataFrame, output_dir: str) -> bool:
    """Write ``df`` to a new folder as CSV with a header, one file per partition, unless empty.

    Returns whether a report was written.
    """
    if df.isEmpty():
        return False
    df.write.options(**_CSV_OPTIONS).csv(output_dir)
    return True
