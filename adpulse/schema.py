"""The typed request log: 85 columns in delivery order.

A delivered line carries these fields, comma-separated, in exactly this order;
ingest stores field ``i`` as column ``i`` with the type given here.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 log fields in delivery order, each with its stored type
# (s = string, i = 32-bit int, d = double).
LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", "s"), ("advertisersid", "i"), ("adorderid", "i"), ("adcreativeid", "i"),
    ("adplatformproviderid", "i"), ("sdkversion", "s"), ("adplatformkey", "s"),
    ("putinmodeltype", "i"), ("requestmode", "i"), ("adprice", "d"), ("adppprice", "d"),
    ("requestdate", "s"), ("ip", "s"), ("appid", "s"), ("appname", "s"), ("uuid", "s"),
    ("device", "s"), ("client", "i"), ("osversion", "s"), ("density", "s"), ("pw", "i"),
    ("ph", "i"), ("long", "s"), ("lat", "s"), ("provincename", "s"), ("cityname", "s"),
    ("ispid", "i"), ("ispname", "s"), ("networkmannerid", "i"), ("networkmannername", "s"),
    ("iseffective", "i"), ("isbilling", "i"), ("adspacetype", "i"), ("adspacetypename", "s"),
    ("devicetype", "i"), ("processnode", "i"), ("apptype", "i"), ("district", "s"),
    ("paymode", "i"), ("isbid", "i"), ("bidprice", "d"), ("winprice", "d"), ("iswin", "i"),
    ("cur", "s"), ("rate", "d"), ("cnywinprice", "d"), ("imei", "s"), ("mac", "s"),
    ("idfa", "s"), ("openudid", "s"), ("androidid", "s"), ("rtbprovince", "s"),
    ("rtbcity", "s"), ("rtbdistrict", "s"), ("rtbstreet", "s"), ("storeurl", "s"),
    ("realip", "s"), ("isqualityapp", "i"), ("bidfloor", "d"), ("aw", "i"), ("ah", "i"),
    ("imeimd5", "s"), ("macmd5", "s"), ("idfamd5", "s"), ("openudidmd5", "s"),
    ("androididmd5", "s"), ("imeisha1", "s"), ("macsha1", "s"), ("idfasha1", "s"),
    ("openudidsha1", "s"), ("androididsha1", "s"), ("uuidunknow", "s"), ("userid", "s"),
    ("iptype", "i"), ("initbidprice", "d"), ("adpayment", "d"), ("agentrate", "d"),
    ("lrate", "d"), ("adxrate", "d"), ("title", "s"), ("keywords", "s"), ("tagid", "s"),
    ("callbackdate", "s"), ("channelid", "s"), ("mediatype", "i"),
]

_TYPES = {"s": T.StringType(), "i": T.IntegerType(), "d": T.DoubleType()}

LOG_COLUMNS: list[str] = [name for name, _ in LOG_FIELDS]
INT_COLUMNS: list[str] = [name for name, kind in LOG_FIELDS if kind == "i"]
DOUBLE_COLUMNS: list[str] = [name for name, kind in LOG_FIELDS if kind == "d"]
NUMERIC_COLUMNS: list[str] = [name for name, kind in LOG_FIELDS if kind in ("i", "d")]
FIELD_COUNT = len(LOG_FIELDS)

LOG_SCHEMA = T.StructType(
    [T.StructField(name, _TYPES[kind], True) for name, kind in LOG_FIELDS]
)

# The header line some log servers write first: the column names joined by commas.
HEADER_LINE = ",".join(LOG_COLUMNS)

# The twelve columns most jobs hand back for inspection: identity, area and
# every input of the KPI rules.
SUMMARY_COLUMNS: list[str] = [
    "sessionid", "adorderid", "requestmode", "provincename", "cityname", "iseffective",
    "isbilling", "processnode", "isbid", "winprice", "iswin", "adpayment",
]

# Identifier columns that name a device, in the order a device key prefers them.
DEVICE_KEY_COLUMNS: list[str] = ["imei", "idfa", "androidid", "openudid", "mac"]

# Identifier columns that link rows of one device together.
DEVICE_ID_COLUMNS: list[str] = ["imei", "mac", "idfa", "openudid", "androidid"]

# The label for rows that have neither an app name nor an app id ("unknown").
UNKNOWN_APP = "未知"

assert FIELD_COUNT == 85 and len(INT_COLUMNS) == 25 and len(DOUBLE_COLUMNS) == 12
