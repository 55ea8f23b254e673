"""Column expressions shared by the operators.

Every helper returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation.
"""

from cellcensus.functions.columns import (
    band_label,
    day_date,
    day_end,
    day_in,
    date_parts,
    identity_key,
    in_catalog,
)
from cellcensus.functions.paths import parse_path, counting_path
from cellcensus.functions.lines import clean_line, line_fields, is_int_text, int_or_null
