"""Every version of every incident record, with the period in which it was valid.

The history is a table of its own: the 22 fields of the record, where the version came from
(``file_name`` and ``line_number``, null for the incident table) and its period. Adding rows to
it builds it anew from its own versions and the new ones, so adding the same rows again changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.dates import incident_timestamp
from rowsmith.operators.versions import latest_per_key
from rowsmith.schemas import CRIME_COLUMNS

ORIGIN = ["file_name", "line_number"]


def table_versions(crimes: DataFrame) -> DataFrame:
    """Rows of the incident table as versions without an origin."""
    return crimes.select(*CRIME_COLUMNS, F.lit(None).cast("string").alias("file_name"),
                         F.lit(None).cast("bigint").alias("line_number"))


def record_history(*versions: DataFrame) -> DataFrame:
    """One row per id and update time, with ``valid_from`` and ``valid_to``.

    Each argument holds versions: :func:`table_versions`, good rows of the feed, or an earlier
    history. Of rows that share id and update time, one from the feed wins over the table, and
    within the feed the greatest (file name, line number). ``valid_to`` is the start of the next
    version, null for the newest. Rows without an id or a readable update time are left out.

    Rows are dealt by id once; versions and periods are then found without another shuffle.
    """
    rows = None
    for some in versions:
        own = some.select(*CRIME_COLUMNS, *ORIGIN)
        rows = own if rows is None else rows.unionByName(own)
    dated = rows.withColumn("valid_from", incident_timestamp("updated_on")).where(
        "id is not null and valid_from is not null").repartition("id")
    # A null file name sorts before any other, so the table's rows lose against the feed's.
    distinct = latest_per_key(dated, ["id", "valid_from"], [F.col(c) for c in ORIGIN],
                              [*CRIME_COLUMNS, *ORIGIN, "valid_from"])
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return distinct.withColumn("valid_to", following)
