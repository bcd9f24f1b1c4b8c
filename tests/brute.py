"""Plain-Python versions of the listing rules, row by row, to check the Spark jobs against."""

import json

import pandas as pd

FIELDS = [
    "price", "title", "link", "pictures", "floor_plan", "address", "bedrooms", "bathrooms", "receptions",
    "epc_rating", "tenure", "time_remaining_on_lease", "service_charge", "council_tax_band", "ground_rent",
]


def as_text(x):
    if x is None or isinstance(x, str):
        return x
    return json.dumps(x, separators=(",", ":"), ensure_ascii=False)


def decode(value):
    """(is_object, fields) of one payload, parsed strictly."""
    if value is None:
        return False, {f: None for f in FIELDS}
    try:
        obj = json.loads(value.decode("utf-8"))
    except ValueError:
        return False, {f: None for f in FIELDS}
    if not isinstance(obj, dict):
        return False, {f: None for f in FIELDS}
    out = {}
    for f in FIELDS:
        x = obj.get(f)
        if f == "pictures":
            right = isinstance(x, list) and not any(isinstance(p, (list, dict)) for p in x)
            out[f] = [as_text(p) for p in x] if right else None
        elif isinstance(x, (list, dict)):
            out[f] = None
        else:
            out[f] = as_text(x)
    return True, out


def reason(is_object, rec):
    if not is_object:
        return "unparseable"
    if not rec["link"]:
        return "missing_link"
    if rec["pictures"] is not None and any(p is None for p in rec["pictures"]):
        return "null_picture"
    return None


def messages(path):
    """Distinct messages with decoded fields and reason."""
    df = pd.read_parquet(path).drop_duplicates(["topic", "partition", "offset"])
    rows = []
    for r in df.itertuples(index=False):
        ok, rec = decode(r.value)
        rows.append({"topic": r.topic, "partition": r.partition, "offset": r.offset, "timestamp": r.timestamp,
                     "value": r.value, **rec, "reason": reason(ok, rec)})
    return pd.DataFrame(rows)


def accepted(msgs):
    acc = msgs[msgs.reason.isna()].copy()
    acc["pictures"] = acc.pictures.map(lambda p: p if p else None)
    return acc.sort_values(["link", "timestamp", "partition", "offset"])


def current(msgs):
    return accepted(msgs).groupby("link", sort=False).tail(1)
