"""The app dictionary: parsing, latest names, lookups and the published store.

The dictionary file is tab-separated: field 1 is the app name and field 4 the
app id, both verbatim.  A repeated id is renamed by its later lines, so the
line with the largest ``line_no`` wins.  The latest dictionary is always
reduced to one row per id before any join, so a lookup never multiplies log
rows.

App reports do not join the raw log.  They first sum the log per (own name,
id to look up) pair, a table the size of the app catalogue, and join that to
the dictionary; a hot app id is combined map-side instead of skewing a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions import kpi, naming
from adpulse.operators.ingest import DICTIONARY_SEPARATOR, field_count
from adpulse.operators.kpis import APP_DICTIONARY_LAYOUT, APP_STORE_LAYOUT, shape_report

DICTIONARY_MIN_FIELDS = 5
ID_FIELD = 4
NAME_FIELD = 1


def parse_dictionary(lines: DataFrame, column: str = "value") -> DataFrame:
    """Dictionary lines (``line_no``, ``value``) to ``appid, appname, line_no``.

    Lines with fewer than five tab-separated fields are dropped; extra fields
    are ignored.
    """
    kept = lines.where(field_count(F.col(column), DICTIONARY_SEPARATOR) >= DICTIONARY_MIN_FIELDS)
    f = F.split(F.col(column), DICTIONARY_SEPARATOR, -1)
    return kept.select(
        F.get(f, ID_FIELD).alias("appid"), F.get(f, NAME_FIELD).alias("appname"), "line_no"
    )


def latest_dictionary(pairs: DataFrame) -> DataFrame:
    """One row per app id: the name from its line with the largest ``line_no``."""
    return pairs.groupBy("appid").agg(
        F.max_by("appname", "line_no").alias("appname"), F.max("line_no").alias("line_no")
    )


def dictionary_conflicts(pairs: DataFrame) -> DataFrame:
    """Ids named in more than one way: line count, distinct names and the latest name."""
    return (
        pairs.groupBy("appid")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("appname").alias("names"),
            F.max_by("appname", "line_no").alias("latest_name"),
        )
        .where(F.col("names") >= 2)
    )


def shared_names(latest: DataFrame) -> DataFrame:
    """Latest names held by two or more ids (app reports merge such ids)."""
    return (
        latest.groupBy("appname")
        .agg(F.count(F.lit(1)).alias("ids"))
        .where(F.col("ids") >= 2)
    )


def store_drift(store: DataFrame, latest: DataFrame) -> DataFrame:
    """Ids in both the store and the dictionary whose names differ exactly."""
    s = store.select("appid", F.col("appname").alias("store_name"))
    d = latest.select("appid", F.col("appname").alias("dict_name"))
    return s.join(d, "appid").where(~F.col("store_name").eqNullSafe(F.col("dict_name")))


def publish(store: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert: ids in the dictionary take its name ('' included); other ids keep theirs."""
    new = latest.select("appid", "appname")
    kept = store.select("appid", "appname").join(new, "appid", "left_anti")
    return kept.unionByName(new)


def _lookup_table(names: DataFrame, alias: str) -> DataFrame:
    return names.select(F.col("appid").alias("_lk_id"), F.col("appname").alias(alias))


def resolve_app_names(log: DataFrame, latest: DataFrame) -> DataFrame:
    """Add ``resolved_name`` per log row, looking missing names up in the dictionary file.

    Own name, else the dictionary's name even if '', else the id, else unknown.
    Spark broadcasts the dictionary when its measured size allows and
    otherwise plans a shuffle join with skewed ids split.
    """
    joined = log.join(_lookup_table(latest, "_lk_name"), F.col("appid") == F.col("_lk_id"), "left")
    name = naming.name_from_dictionary(F.col("appname"), F.col("appid"), F.col("_lk_name"))
    return joined.withColumn("resolved_name", name).drop("_lk_id", "_lk_name")


def resolve_app_names_stored(log: DataFrame, store: DataFrame) -> DataFrame:
    """Add ``resolved_name`` per log row from the published store; an empty stored name gives the id."""
    joined = log.join(_lookup_table(store, "_lk_name"), F.col("appid") == F.col("_lk_id"), "left")
    name = naming.name_from_store(F.col("appname"), F.col("appid"), F.col("_lk_name"))
    return joined.withColumn("resolved_name", name).drop("_lk_id", "_lk_name")


# --- reports grouped by the resolved name, pre-aggregated before the lookup ---

def _naming_keys() -> tuple:
    name, appid = F.col("appname"), F.col("appid")
    own = F.when(naming.is_set(name), name).alias("_own")
    lookup = F.when(naming.needs_lookup(name, appid), appid).alias("_lookup_id")
    return own, lookup


def partial_by_name(log: DataFrame, extra_keys: list[str], aggs: dict) -> DataFrame:
    """Sum ``aggs`` per extra keys and naming pair (own name, id to look up)."""
    own, lookup = _naming_keys()
    return log.groupBy(*extra_keys, own, lookup).agg(*[e.alias(n) for n, e in aggs.items()])


def name_partials(partials: DataFrame, names: DataFrame, source: str) -> DataFrame:
    """Add ``appName`` to pre-aggregated rows from the dictionary (``source='dictionary'``) or store."""
    # Rows with a name of their own match nothing.  The second key spreads them by that name;
    # with the id alone, which they lack, a shuffle join would send all of them to one task.
    lookup = _lookup_table(names, "_lk_name").withColumn("_lk_spread", F.xxhash64("_lk_id"))
    spread = F.xxhash64(F.coalesce("_lookup_id", "_own"))
    joined = partials.join(
        lookup, (F.col("_lookup_id") == F.col("_lk_id")) & (spread == F.col("_lk_spread")), "left"
    )
    # In a partial row the own name is set, or the id needs a lookup, or neither.
    fill = naming.name_from_dictionary if source == "dictionary" else naming.name_from_store
    name = fill(F.col("_own"), F.col("_lookup_id"), F.col("_lk_name"))
    return joined.withColumn("appName", name).drop("_lk_id", "_lk_name", "_lk_spread", "_own", "_lookup_id")


def kpis_by_app_name(log: DataFrame, names: DataFrame, source: str, rules: str,
                     extra_keys: list[str] | None = None) -> DataFrame:
    """The nine measures summed per (extra keys, resolved app name)."""
    extra_keys = list(extra_keys or [])
    partials = partial_by_name(log, extra_keys, kpi.measure_sums(rules))
    named = name_partials(partials, names, source)
    return named.groupBy(*extra_keys, "appName").agg(
        *[F.sum(m).alias(m) for m in kpi.MEASURES]
    )


def app_kpis(log: DataFrame, latest: DataFrame) -> DataFrame:
    """Exclusive-rule KPIs per app name, names filled from the dictionary file (doubles)."""
    sums = kpis_by_app_name(log, latest, "dictionary", kpi.EXCLUSIVE)
    return shape_report(sums, [("appName", "appName")], APP_DICTIONARY_LAYOUT, "double")


def app_kpis_stored(log: DataFrame, store: DataFrame) -> DataFrame:
    """Exclusive-rule KPIs per app name, names filled from the published store (doubles)."""
    sums = kpis_by_app_name(log, store, "store", kpi.EXCLUSIVE)
    return shape_report(sums, [("appName", "appName")], APP_STORE_LAYOUT, "double")


def unknown_app_ids(log: DataFrame, pairs: DataFrame) -> DataFrame:
    """Ids that rows need named but no dictionary line knows, with their row counts."""
    need = naming.needs_lookup(F.col("appname"), F.col("appid"))
    counts = log.where(need).groupBy("appid").agg(F.count(F.lit(1)).alias("rows"))
    known = pairs.select("appid").distinct()
    return counts.join(known, "appid", "left_anti")


def lookup_diff(log: DataFrame, latest: DataFrame, store: DataFrame) -> DataFrame:
    """Name pairs where the dictionary file and the store name a row differently, with row counts."""
    partials = partial_by_name(log, [], {"rows": F.count(F.lit(1))})
    d = _lookup_table(latest, "_d_name")
    s = store.select(F.col("appid").alias("_s_id"), F.col("appname").alias("_s_name"))
    joined = partials.join(d, F.col("_lookup_id") == F.col("_lk_id"), "left").join(
        s, F.col("_lookup_id") == F.col("_s_id"), "left"
    )
    dict_name = naming.name_from_dictionary(F.col("_own"), F.col("_lookup_id"), F.col("_d_name"))
    store_name = naming.name_from_store(F.col("_own"), F.col("_lookup_id"), F.col("_s_name"))
    return (
        joined.select(dict_name.alias("dict_name"), store_name.alias("store_name"), "rows")
        .where(F.col("dict_name") != F.col("store_name"))
        .groupBy("dict_name", "store_name")
        .agg(F.sum("rows").alias("rows"))
    )
