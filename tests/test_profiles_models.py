import json

import pandas as pd

from brickyard.plans import model_jobs, profile_jobs

LEAVES = [
    ("name", "first"), ("name", "last"), ("gender",), ("location", "street", "number"), ("location", "street", "name"),
    ("location", "city"), ("location", "state"), ("location", "country"), ("location", "postcode"), ("email",),
    ("login", "username"), ("dob", "date"), ("phone",), ("registered", "date"), ("picture", "medium"),
]


def text(x):
    return x if x is None or isinstance(x, str) else json.dumps(x)


def leaf(obj, path):
    for p in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(p)
    return obj


def profile_reason(status, body):
    if status != 200:
        return "bad_status", None
    try:
        obj = json.loads(body)
    except (TypeError, ValueError):
        return "unparseable", None
    if not isinstance(obj, dict):
        return "unparseable", None
    results = obj.get("results")
    if not isinstance(results, list) or not results:
        return "no_result", None
    r = results[0]
    if not isinstance(r, dict):
        return "missing_field", None
    if any(leaf(r, p) is None for p in LEAVES):
        return "missing_field", None
    loc = r["location"]
    address = f"{text(loc['street']['number'])} {text(loc['street']['name'])}, {loc['city']}, {loc['state']}, {loc['country']}"
    return None, (r["name"]["first"], address, text(loc["postcode"]), r["login"]["username"])


def test_profiles_and_rejects_partition_responses(spark, sf_dir):
    raw = pd.read_parquet(f"{sf_dir}/profile_responses.parquet")
    want_rejects, want_flat = {}, {}
    for r in raw.itertuples():
        reason, flat = profile_reason(r.status, r.body)
        if reason:
            want_rejects[r.response_id] = reason
        else:
            want_flat[r.response_id] = flat
    got_rejects = {r.response_id: r.reason for r in profile_jobs.profile_rejects(spark, sf_dir).collect()}
    got_flat = {
        r.response_id: (r.first_name, r.address, r.postcode, r.username)
        for r in profile_jobs.flatten_profiles(spark, sf_dir).collect()
    }
    assert got_rejects == want_rejects
    assert got_flat == want_flat
    assert len(got_rejects) + len(got_flat) == len(raw)


def decide(attempts):
    k = 1
    while k in attempts:
        s = attempts[k]
        if s == 200:
            return "ok", k, s
        if s is not None and s != 503:
            return "failed", k, s
        if k >= 3:
            return "exhausted", k, s
        k += 1
    last = max(attempts)
    return "incomplete", last, attempts[last]


def test_model_call_outcomes_follow_retry_policy(spark, sf_dir):
    raw = pd.read_parquet(f"{sf_dir}/model_calls.parquet")
    want = {}
    for key, g in raw.groupby(["crawl_id", "url", "page_fetched_at"]):
        attempts = {int(a): (None if pd.isna(s) else int(s)) for a, s in zip(g.attempt, g.status)}
        want[(key[0], key[1])] = decide(attempts)
    got = {(r.crawl_id, r.url): (r.outcome, r.attempts, r.final_status) for r in model_jobs.model_call_outcomes(spark, sf_dir).collect()}
    assert got == want


def test_parse_model_replies_strict(spark):
    from pyspark.sql import functions as F

    from brickyard.operators.model import parse_reply

    # Made-up model replies for the test.
    replies = [
        ('```json\n{"price": "\\u00a31", "bedrooms": 2, "link": "x"}\n```', True, "£1", "2"),
        ('{"price": "", "price": "£2"}', True, "£2", None),
        ("```\n{\"price\": \"£3\"}\n```", False, None, None),
        ("{'price': '£4'}", False, None, None),
        ('{"price": "£5"} trailing', False, None, None),
        ('{"price": "£6"', False, None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in replies], "t STRING")
    parsed, attrs = parse_reply(F.col("t"))
    got = [(r.p, r.price, r.bedrooms) for r in df.select(parsed.alias("p"), attrs.price.alias("price"), attrs.bedrooms.alias("bedrooms")).collect()]
    assert got == [(r[1], r[2], r[3]) for r in replies]


def usable_profiles(sf_dir):
    raw = pd.read_parquet(f"{sf_dir}/profile_responses.parquet")
    rows = []
    for r in raw.itertuples():
        reason, flat = profile_reason(r.status, r.body)
        if reason is None:
            res = json.loads(r.body)["results"][0]
            rows.append((r.response_id, r.fetched_at, flat[3], res["location"]["country"], res["gender"]))
    return pd.DataFrame(rows, columns=["response_id", "fetched_at", "username", "country", "gender"])


def test_latest_profile_and_counts(spark, sf_dir):
    used = usable_profiles(sf_dir)
    latest = used.sort_values(["fetched_at", "response_id"]).groupby("username").tail(1)
    want = dict(zip(latest.username, latest.response_id))
    got = {r.username: r.response_id for r in profile_jobs.latest_profile_per_username(spark, sf_dir).collect()}
    assert got == want
    counts = used.groupby(["country", "gender"]).size().to_dict()
    got = {(r.country, r.gender): r.profiles for r in profile_jobs.profile_counts_by_country(spark, sf_dir).collect()}
    assert got == counts


def reply_fields(text):
    """Python's reading of a reply: fence removed, then exactly one JSON object."""
    keys = ["price", "address", "bedrooms", "bathrooms", "receptions", "epc_rating", "tenure",
            "time_remaining_on_lease", "service_charge", "council_tax_band", "ground_rent"]
    if text is None:
        return False, (None,) * len(keys)
    try:
        obj = json.loads(text.replace("```json\n", "").replace("\n```", ""))
    except ValueError:
        return False, (None,) * len(keys)
    if not isinstance(obj, dict):
        return False, (None,) * len(keys)
    return True, tuple(text_of(obj.get(k)) for k in keys)


def text_of(x):
    return x if x is None or isinstance(x, str) else json.dumps(x)


def test_parse_replies_and_usage(spark, sf_dir):
    outcomes = {(r.crawl_id, r.url, r.page_fetched_at): r for r in model_jobs.model_call_outcomes(spark, sf_dir).collect()}
    got = {(r.crawl_id, r.url, r.page_fetched_at): r for r in model_jobs.parse_model_replies(spark, sf_dir).collect()}
    assert set(got) == {k for k, r in outcomes.items() if r.outcome == "ok"}
    for k, r in got.items():
        parsed, fields = reply_fields(outcomes[k].reply_text)
        assert r.parsed == parsed
        assert tuple(r[4:]) == fields
    raw = pd.read_parquet(f"{sf_dir}/model_calls.parquet")
    for r in model_jobs.model_usage_per_crawl(spark, sf_dir).collect():
        calls = raw[raw.crawl_id == r.crawl_id]
        ok = calls[calls.status == 200]
        prompt = reply = 0
        for b in ok.body:
            try:
                meta = json.loads(b).get("usageMetadata") or {}
            except (TypeError, ValueError):
                meta = {}
            prompt += int(meta.get("promptTokenCount") or 0)
            reply += int(meta.get("candidatesTokenCount") or 0)
        assert (r.attempts, r.prompt_tokens, r.reply_tokens) == (len(calls), prompt, reply)
        assert r.requests == calls.groupby(["url", "page_fetched_at"]).ngroups
