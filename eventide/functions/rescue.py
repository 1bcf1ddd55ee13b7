"""Point times in other spellings, read by an ordered list of patterns.

The strict rule of :mod:`eventide.functions.timestamps` stays the default everywhere. A
caller who knows how a source misspells its times can name those spellings, and the first
that fits the whole text gives the instant.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.timestamps import MICROS_PER_SECOND, point_micros

#: A format for seconds since the epoch.
EPOCH_SECONDS = "epoch"
#: A format for text that follows the strict rule.
STRICT = "strict"


@dataclass(frozen=True)
class TimePattern:
    """A spelling of times: a regular expression for the whole text, and how to read it.

    ``format`` is a Spark datetime pattern without an offset (read as UTC),
    ``EPOCH_SECONDS`` or ``STRICT``.
    """

    shape: str
    format: str

    def micros(self, text: Column) -> Column:
        """The instant in microseconds since the epoch, NULL where the pattern doesn't fit."""
        if self.format == STRICT:
            instant = point_micros(text)
        elif self.format == EPOCH_SECONDS:
            instant = text.try_cast("long") * MICROS_PER_SECOND
        else:
            utc = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(f"{self.format} xx"))
            instant = F.unix_micros(utc)
        return F.when(text.rlike(rf"^(?:{self.shape})\z"), instant)


#: Spellings seen in ride feeds: padded text, 'March 5 2023 4:17pm', no gap between date and time, epoch seconds.
FEED_PATTERNS = (
    TimePattern(r".*", STRICT),
    TimePattern(r"(?i)[a-z]+ \d{1,2} \d{4} \d{1,2}:\d{2}[ap]m", "MMMM d yyyy h:mma"),
    TimePattern(r"\d{4}-\d{2}-\d{2}\d{2}:\d{2}:\d{2}", "yyyy-MM-ddHH:mm:ss"),
    TimePattern(r"\d{10}", EPOCH_SECONDS),
)


def rescued_time(text: Column, patterns: Sequence[TimePattern]) -> Column:
    """``number`` (from 1) and ``micros`` of the first pattern that fits; NULL if none does.

    Spaces, tabs and line breaks at the ends of the text are ignored.
    """
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    found = [
        F.when(micros.isNotNull(), F.struct(F.lit(number).alias("number"), micros.alias("micros")))
        for number, micros in enumerate((p.micros(trimmed) for p in patterns), 1)
    ]
    return F.coalesce(*found, F.lit(None).cast("struct<number: int, micros: bigint>"))
