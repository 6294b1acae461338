"""Marketing channel of a hit, as a built-in Spark expression.

The channel is the unit of a path. Ad-server hits are named from their
campaign fields, web-analytics hits already carry a ``source / medium``
text, and mobile hits share one placeholder channel:

* ``adriver``: ``view`` when ``adr_typenum`` is exactly ``"0"``, else
  ``click`` (null included), then ``:<utm_source> / <utm_medium>:<adr_profile>``,
  where a null campaign field is written as the text ``null``;
* ``seizmik``: ``seizmik_channel``;
* ``ga`` and ``bq``: ``ga_sourcemedium`` exactly as stored.

A hit whose channel cannot be named (unknown platform, an ad hit without a
profile, a web hit without source/medium) fails the job through
``raise_error`` when the strict form is used, so a null can never slip into a
path and shift it against its timeline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Platforms whose hits can be given a channel.
AD_SOURCE = "adriver"
MOBILE_SOURCE = "seizmik"
WEB_SOURCES = ("ga", "bq")
KNOWN_SOURCES = (AD_SOURCE, MOBILE_SOURCE, *WEB_SOURCES)

# Channel text shared by all mobile hits.
MOBILE_CHANNEL = "seizmik_channel"


def _null_as_text(c: Column) -> Column:
    return F.coalesce(c, F.lit("null"))


def channel_col(strict: bool = True) -> Column:
    """The channel of each hit.

    With ``strict=False`` an unnamable hit gives null instead of an error, for
    callers that filter such hits out themselves.
    """
    src = F.col("src")
    kind = F.when(F.col("adr_typenum") == F.lit("0"), F.lit("view")).otherwise(F.lit("click"))
    ad = F.concat(
        kind,
        F.lit(":"),
        _null_as_text(F.col("utm_source")),
        F.lit(" / "),
        _null_as_text(F.col("utm_medium")),
        F.lit(":"),
        F.col("adr_profile"),
    )
    named = (
        F.when((src == AD_SOURCE) & F.col("adr_profile").isNotNull(), ad)
        .when(src == MOBILE_SOURCE, F.lit(MOBILE_CHANNEL))
        .when(src.isin(*WEB_SOURCES) & F.col("ga_sourcemedium").isNotNull(), F.col("ga_sourcemedium"))
    )
    if not strict:
        return named
    reason = (
        F.when(src == AD_SOURCE, F.lit("ad hit without adr_profile"))
        .when(src.isin(*WEB_SOURCES), F.lit("web hit without ga_sourcemedium"))
        .otherwise(F.concat(F.lit("unknown source platform: "), F.coalesce(src, F.lit("null"))))
    )
    return F.coalesce(named, F.raise_error(F.concat(F.lit("cannot name the channel of a hit: "), reason)).cast("string"))


def label_channels(hits: DataFrame, strict: bool = True) -> DataFrame:
    """Add a ``channel`` column to conformed hits."""
    return hits.withColumn("channel", channel_col(strict))
