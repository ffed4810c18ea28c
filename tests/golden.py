"""A hand-made log and dictionary whose reports were worked out by hand.

Eight rows pin down where the rule sets and the two lookups differ: a lost
bid, a winning bid, processing node 4, an order id of 0 and -1, a win without
a bid, a click that is not billable, an all-zero group, empty keys, an own
name of one space, a repeated dictionary id and an empty dictionary name.
"""

from __future__ import annotations

from adpulse.schema import LOG_COLUMNS

# sessionid, provincename, cityname, appid, appname, requestmode, processnode,
# iseffective, isbilling, isbid, iswin, adorderid, winprice, adpayment
GOLDEN_ROWS = [
    ("r1", "P1", "C1", "a1", "Direct", 1, 1, 0, 0, 0, 0, 0, 0, 0),
    ("r2", "P1", "C1", "a1", "", 1, 2, 1, 1, 1, 0, 5, 0, 0),
    ("r3", "P1", "C1", "a2", "", 1, 3, 1, 1, 1, 1, 5, 2000, 1000),
    ("r4", "P1", "C1", "a3", "", 1, 4, 1, 1, 1, 1, 0, 4000, 3000),
    ("r5", "P1", "C2", "a9", "", 2, 0, 1, 1, 0, 1, 7, 500, 250),
    ("r6", "P1", "C2", "", "", 3, 0, 1, 0, 1, 1, 7, 9000, 9000),
    ("r7", "P2", "C1", "a1", " ", 2, 0, 0, 1, 1, 1, 7, 9000, 9000),
    ("r8", "", "", "a4", "", 1, 0, 1, 1, 1, 0, -1, 0, 0),
]
GOLDEN_COLUMNS = [
    "sessionid", "provincename", "cityname", "appid", "appname", "requestmode", "processnode",
    "iseffective", "isbilling", "isbid", "iswin", "adorderid", "winprice", "adpayment",
]

# Dictionary lines (tab-separated): line 4 is too short; line 5 renames a1.
GOLDEN_DICTIONARY = [
    "x\tOld\tx\tx\ta1",
    "x\tBeta\tx\tx\ta2\textra",
    "x\t\tx\tx\ta3",
    "x\tShort\tx\ta4",
    "x\tAlpha\tx\tx\ta1",
]


def golden_lines() -> list[str]:
    """The golden rows as delivered 85-field lines; unlisted fields are empty."""
    out = []
    for row in GOLDEN_ROWS:
        values = dict(zip(GOLDEN_COLUMNS, row))
        out.append(",".join(str(values.get(c, "")) for c in LOG_COLUMNS))
    return out


EXPECTED_COUNTS = [("P1", "C1", 4), ("P1", "C2", 2), ("P2", "C1", 1), ("", "", 1)]

EXPECTED_AREA_EXCLUSIVE = [
    ("P1", "C1", 3.0, 2.0, 1.0, 2.0, 1.0, 3.0, 4.0, 0.0, 0.0),
    ("P1", "C2", 0.0, 0.0, 0.0, 0.0, 1.0, 0.25, 0.5, 1.0, 1.0),
    ("P2", "C1", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    ("", "", 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0),
]

EXPECTED_AREA_INDEPENDENT = [
    ("P1", "C1", 4, 3, 1, 2, 2, 0, 0, 6.0, 4.0),
    ("P1", "C2", 0, 0, 0, 0, 1, 1, 1, 0.5, 0.25),
    ("P2", "C1", 0, 0, 0, 0, 0, 0, 0, 0.0, 0.0),
    ("", "", 0, 0, 0, 1, 0, 0, 0, 0.0, 0.0),
]

EXPECTED_APP_DICTIONARY = [
    ("Direct", 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    ("Alpha", 1.0, 1.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    ("Beta", 1.0, 1.0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    ("", 0.0, 0.0, 0.0, 0.0, 1.0, 3.0, 4.0, 0.0, 0.0),
    ("a9", 0.0, 0.0, 0.0, 0.0, 1.0, 0.25, 0.5, 1.0, 0.0),
    ("未知", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0),
    (" ", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    ("a4", 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0),
]
