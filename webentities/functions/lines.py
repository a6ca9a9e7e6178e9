"""Text output formats for counts and predictions: one unquoted nested tuple per line."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit

# Output folder names; the first two are suffixed with the run's timestamp in epoch seconds.
SITE_COUNTS_FOLDER = "count-per-site"
PREDICTIONS_FOLDER = "predictions"
GLOBAL_COUNTS_FOLDER = "count-global"

# Patterns for a saved count line (host, token, label, n) and for a run's site counts folder.
SITE_COUNT_LINE = r"(?s)\A\(\([^,]++,\(.+,[A-Z]++\)\),[0-9]{1,10}\)\z"
SITE_COUNTS_RUN = rf"\A{SITE_COUNTS_FOLDER}[0-9]{{1,18}}\z"

MISSING_HOST = "null"


def site_count_line() -> Column:
    """Format a row as ``((host,(token,label)),n)``."""
    return _format_line(
        "(({},({},{})),{})",
        coalesce("host", lit(MISSING_HOST)),
        "token",
        "label",
        _as_string("n"),
    )


def global_count_line() -> Column:
    """Format a row as ``((token,label),n)``."""
    return _format_line("(({},{}),{})", "token", "label", _as_string("n"))


def prediction_line() -> Column:
    """Format a row as ``((token,label),host,prediction)``."""
    return _format_line(
        "(({},{}),{},{})", "token", "label", "host", _as_string("prediction")
    )


def _format_line(template: str, *fields: Column | str) -> Column:
    """Fill each ``{}`` in ``template`` with a field, avoiding the per-row parsing of ``format_string``."""
    prefix, *literals = map(lit, template.split("{}"))
    return concat(
        prefix, *(part for pair in zip(fields, literals, strict=True) for part in pair)
    )


def _as_string(column_name: str) -> Column:
    return col(column_name).cast("string")
