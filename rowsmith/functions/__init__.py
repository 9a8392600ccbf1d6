"""Column expressions built only from Spark's built-in functions, so they stay in generated code."""

from rowsmith.functions.dates import (
    incident_hour, incident_instant, incident_month, incident_timestamp, month_key,
    month_index, quote_date,
)
from rowsmith.functions.text import (
    concat_strings, format_line, name_key, split_field, substring, type_key,
)
