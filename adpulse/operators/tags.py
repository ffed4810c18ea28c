"""Per-device interest tags from apps, keywords, places and device fields.

Every row gives its device a set of tags; a tag's weight is the number of rows
carrying it, discounted by ``decay`` per day of age relative to the newest day
in the log, so interests seen across many days and recently weigh most.  A row
without a readable time has full weight but counts towards no day.

Rows are exploded into (device, tag, day) and counted before anything is
joined.  App tags of rows without their own name carry the app id and are
named from the store after that aggregation, so the lookup never touches raw
rows.  The newest day comes from a scan of the time column alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions import naming
from adpulse.functions.devices import device_key
from adpulse.functions.times import event_time

# Tag prefixes and the log column each comes from.
FIELD_TAGS = [
    ("province", "provincename"), ("city", "cityname"), ("device", "device"),
    ("os", "osversion"), ("network", "networkmannername"), ("isp", "ispname"),
    ("adspace", "adspacetypename"),
]
KEYWORD_SEPARATOR = "|"
DEFAULT_DECAY = 0.9


def _tag(prefix: str, value: Column) -> Column:
    return F.when(value.isNotNull() & (F.trim(value) != F.lit("")), F.concat(F.lit(prefix + ":"), value))


def _row_tags() -> Column:
    name, appid = F.col("appname"), F.col("appid")
    app = F.when(naming.is_set(name), F.concat(F.lit("app:"), name)).when(
        naming.is_set(appid), F.concat(F.lit("appid:"), appid)
    )
    fields = [_tag(p, F.col(c)) for p, c in FIELD_TAGS]
    keywords = F.transform(
        F.split(F.coalesce(F.col("keywords"), F.lit("")), "\\" + KEYWORD_SEPARATOR, -1),
        lambda k: _tag("kw", k),
    )
    return F.filter(F.concat(F.array(app, *fields), keywords), lambda t: t.isNotNull())


def interest_tags(log: DataFrame, store: DataFrame, decay: float = DEFAULT_DECAY) -> DataFrame:
    """``device_key, tag, weight, rows, days, last_day`` for every device and tag."""
    day = F.to_date(event_time(F.col("requestdate")))
    newest = log.select(F.max(day)).scalar()
    daily = (
        log.select(device_key().alias("device_key"), day.alias("day"), _row_tags().alias("tags"))
        .where("device_key IS NOT NULL")
        .select("device_key", "day", F.explode("tags").alias("tag"))
        .groupBy("device_key", "tag", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Only app-id tags need a name (an empty stored name keeps the id).  The others get keys
    # that no app has, many different ones, so that a shuffled join spreads them.
    by_id = F.col("tag").startswith("appid:")
    other = F.concat(F.lit("\0"), F.pmod(F.xxhash64("device_key"), F.lit(10_000)).cast("string"))
    names = store.select(F.col("appid").alias("_id"), F.nullif("appname", F.lit("")).alias("_name"))
    ids = daily.withColumn("_id", F.when(by_id, F.substring("tag", 7, 1 << 20)).otherwise(other)).join(names, "_id", "left")
    tag = F.when(by_id, F.concat(F.lit("app:"), F.coalesce("_name", "_id"))).otherwise(F.col("tag"))
    # An app seen on one day by name and by id is one tag on that day.
    named = ids.groupBy("device_key", tag.alias("tag"), "day").agg(F.sum("n").alias("n"))
    age = F.coalesce(F.datediff(newest, F.col("day")), F.lit(0))
    return named.groupBy("device_key", "tag").agg(
        F.sum(F.col("n") * F.pow(F.lit(decay), age)).alias("weight"),
        F.sum("n").alias("rows"),
        F.count("day").alias("days"),
        F.max("day").alias("last_day"),
    )
