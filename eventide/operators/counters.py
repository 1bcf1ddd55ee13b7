"""Job-wide data-quality counters.

The counters are plain aggregate expressions. Used in ``agg`` they give a
one-row table; used in ``DataFrame.observe`` they are published as job
metrics (per micro-batch in a stream, in ``StreamingQueryProgress``) without
an extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_quality(micros: Column) -> list[Column]:
    """``correct_timestamps`` (readable point times) and ``wrong_timestamps`` (NULL or invalid)."""
    return [
        F.count_if(micros.isNotNull()).alias("correct_timestamps"),
        F.count_if(micros.isNull()).alias("wrong_timestamps"),
    ]
