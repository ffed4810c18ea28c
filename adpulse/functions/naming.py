"""Choosing the app name a report groups by.

A row's own ``appname`` wins when it is set; a name of one space counts as set.
Otherwise the app id is looked up, and a row with neither name nor id is
labelled as unknown.  The two lookups differ only in what an empty looked-up
name means: the dictionary file keeps ``''`` as a name, while the published
store falls back to the id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.schema import UNKNOWN_APP


def is_set(c: Column) -> Column:
    """True when the text is neither null nor empty (a space is set)."""
    return c.isNotNull() & (c != F.lit(""))


def needs_lookup(name: Column, appid: Column) -> Column:
    """True when a row has no own name but has an id to look up."""
    return ~F.coalesce(is_set(name), F.lit(False)) & F.coalesce(is_set(appid), F.lit(False))


def name_from_dictionary(name: Column, appid: Column, looked_up: Column) -> Column:
    """Own name, else the dictionary's name even if '', else the id, else unknown."""
    return (
        F.when(is_set(name), name)
        .when(is_set(appid), F.coalesce(looked_up, appid))
        .otherwise(F.lit(UNKNOWN_APP))
    )


def name_from_store(name: Column, appid: Column, looked_up: Column) -> Column:
    """Own name, else the store's name unless empty, else the id, else unknown."""
    return (
        F.when(is_set(name), name)
        .when(is_set(appid), F.coalesce(F.nullif(looked_up, F.lit("")), appid))
        .otherwise(F.lit(UNKNOWN_APP))
    )
