"""The advertising KPI rules, written once as column expressions.

Two rule sets exist and give different answers on purpose:

* **independent** - each measure is tested on its own, so a winning bid counts
  as a bid and as a win, and processing nodes 4 and 5 count as raw and valid
  requests;
* **exclusive** - the win test is the *else* branch of the bid test, so a row
  counted as a bid never adds a win, cost or expense, and only nodes 1 to 3 count
  in the request funnel.

Inputs that are null count as 0, so a null flag never hides a measure.  Prices
are per thousand and divided by 1000 per row, before summing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INDEPENDENT = "independent"
EXCLUSIVE = "exclusive"

# Names of the nine per-row measures, in report order.
MEASURES = ["raw_req", "eff_req", "ad_req", "rtb_req", "win_req", "show", "click", "winprice", "adpayment"]
COUNT_MEASURES = MEASURES[:7]
MONEY_MEASURES = MEASURES[7:]

# Log columns the rules read.
KPI_INPUT_COLUMNS = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
    "adorderid", "winprice", "adpayment",
]


def num(name: str) -> Column:
    """An int column with null read as 0."""
    return F.coalesce(F.col(name), F.lit(0))


def price(name: str) -> Column:
    """A price column with null read as 0.0, divided by 1000 (prices are per thousand)."""
    return F.coalesce(F.col(name), F.lit(0.0)) / F.lit(1000.0)


def is_request() -> Column:
    """REQ: the row is an ad request."""
    return num("requestmode") == 1


def is_bid() -> Column:
    """BID: a valid, billable bid on a real ad order."""
    return (
        (num("iseffective") == 1)
        & (num("isbilling") == 1)
        & (num("isbid") == 1)
        & (num("adorderid") != 0)
    )


def is_win() -> Column:
    """WIN: a valid, billable won auction."""
    return (num("iseffective") == 1) & (num("isbilling") == 1) & (num("iswin") == 1)


def is_show() -> Column:
    """An impression of valid traffic."""
    return (num("requestmode") == 2) & (num("iseffective") == 1)


def is_click() -> Column:
    """A click of valid traffic."""
    return (num("requestmode") == 3) & (num("iseffective") == 1)


def flag(pred: Column) -> Column:
    """1 when the predicate holds, else 0."""
    return F.when(pred, F.lit(1)).otherwise(F.lit(0))


def exclusive_win() -> Column:
    """A win under the exclusive rules: a win that is not also a bid."""
    return is_win() & ~is_bid()


def predicates(rules: str) -> dict[str, Column]:
    """The seven count predicates of a rule set, by measure name."""
    node = num("processnode")
    if rules == INDEPENDENT:
        funnel = {
            "raw_req": is_request() & (node >= 1),
            "eff_req": is_request() & (node >= 2),
            "ad_req": is_request() & (node == 3),
        }
        win = is_win()
    elif rules == EXCLUSIVE:
        funnel = {
            "raw_req": is_request() & node.isin(1, 2, 3),
            "eff_req": is_request() & node.isin(2, 3),
            "ad_req": is_request() & (node == 3),
        }
        win = exclusive_win()
    else:
        raise ValueError(f"unknown rule set {rules!r}")
    return {
        **funnel,
        "rtb_req": is_bid(),
        "win_req": win,
        "show": is_show(),
        "click": is_click(),
    }


def measure_columns(rules: str) -> dict[str, Column]:
    """The nine per-row measures of a rule set: seven 0/1 ints and two prices."""
    preds = predicates(rules)
    win = preds["win_req"]
    cols = {name: flag(p) for name, p in preds.items()}
    cols["winprice"] = F.when(win, price("winprice")).otherwise(F.lit(0.0))
    cols["adpayment"] = F.when(win, price("adpayment")).otherwise(F.lit(0.0))
    return cols


def measure_sums(rules: str) -> dict[str, Column]:
    """Aggregate expressions summing the nine measures; counts are bigint, never null."""
    preds = predicates(rules)
    win = preds["win_req"]
    sums = {name: F.count_if(p) for name, p in preds.items()}
    sums["winprice"] = F.coalesce(F.sum(F.when(win, price("winprice")).otherwise(F.lit(0.0))), F.lit(0.0))
    sums["adpayment"] = F.coalesce(F.sum(F.when(win, price("adpayment")).otherwise(F.lit(0.0))), F.lit(0.0))
    return sums
