"""Parsers for delivered lookup files, given as one row per line. The first line of each file is its header."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, when

from fleetledger.functions.codes import is_full_match
from fleetledger.functions.csv_line import parse_csv_line


def _parse_data_lines(lines: DataFrame, file_kind: str, field_count: int) -> DataFrame:
    data_lines = lines.filter(f"filekind = '{file_kind}' AND lineno > 1")
    return data_lines.withColumn("fields", parse_csv_line("linetext", field_count))


def parse_aircraft_lines(lines: DataFrame) -> DataFrame:
    """Parse aircraft lines, adding ``status`` (ok, malformed or incomplete) and, if ok, the four fields as strings."""
    status_sql = "CASE WHEN fields IS NULL THEN 'malformed' WHEN array_contains(fields, '') THEN 'incomplete' ELSE 'ok' END"
    field_names = ("aircraft_id", "serial_number", "model", "manufacturer")
    field_exprs = (
        f"IF(status = 'ok', fields[{index}], NULL) AS {name}"
        for index, name in enumerate(field_names)
    )
    return _parse_data_lines(lines, "aircraft", len(field_names)).selectExpr(
        *lines.columns, f"{status_sql} AS status", *field_exprs
    )


def parse_personnel_lines(lines: DataFrame) -> DataFrame:
    """Parse personnel lines, adding ``status`` (ok, malformed or bad_id) and, if ok, the person's ID and airport."""
    parsed_df = _parse_data_lines(lines, "personnel", 2).selectExpr(
        "*", "fields[0] AS id_text"
    )
    # Limit IDs to 18 digits, which always fit in a bigint.
    status = when(isnull("fields"), "malformed").when(
        is_full_match("id_text", "[0-9]{1,18}"), "ok"
    )
    return parsed_df.withColumn("status", status.otherwise("bad_id")).selectExpr(
        *lines.columns,
        "status",
        "CAST(IF(status = 'ok', id_text, NULL) AS BIGINT) AS reporteur_id",
        "IF(status = 'ok', nullif(fields[1], ''), NULL) AS airport",
    )
