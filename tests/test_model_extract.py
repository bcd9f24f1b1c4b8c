import json
import uuid

from pyspark.errors import PythonException
from pyspark.sql import functions as F

from brickyard.operators.model import request_body
from brickyard.plans.extraction_jobs import model_extract_with

# Made-up statuses each fragment's requests receive, in order, for this test.
SCRIPTS = {
    "a": [503, 503, 200],
    "b": [503, 503, 503],
    "c": [429, 200],
    "d": ["down", 200],
    "e": [200],
}


class ScriptedModel:
    """A fake model client that answers each prompt with its scripted statuses, one per call."""

    def __init__(self):
        self.calls = {}

    def generate(self, body):
        prompt = json.loads(body)["contents"][0]["parts"][0]["text"]
        name = prompt.rsplit("\n", 1)[-1]
        n = self.calls.get(name, 0)
        self.calls[name] = n + 1
        status = SCRIPTS[name][min(n, len(SCRIPTS[name]) - 1)]
        if status == "down":
            raise ConnectionError("made-up outage")
        if status != 200:
            return status, "{}"
        reply = "```json\n" + json.dumps({"price": f"£{name}", "bedrooms": 2}) + "\n```"
        return 200, json.dumps({"candidates": [{"content": {"parts": [{"text": reply}]}}]})


def test_inference_follows_the_retry_policy(spark):
    prompts = spark.createDataFrame([(1, f"u{k}", k) for k in SCRIPTS], "crawl_id BIGINT, url STRING, fragment STRING")
    prompts = prompts.withColumn("request_body", request_body(F.col("fragment")))
    out = model_extract_with(prompts, ScriptedModel, waits=[0.0])
    got = {r.url: (r.status, r.attempts, r.parsed, r.price, r.bedrooms) for r in out.collect()}
    assert got == {
        "ua": (200, 3, True, "£a", "2"),
        "ub": (503, 3, False, None, None),
        "uc": (429, 1, False, None, None),
        "ud": (200, 2, True, "£d", "2"),
        "ue": (200, 1, True, "£e", "2"),
    }


class FailingModel:
    """A fake client that answers all prompts but one, writes each call down, and may take the run down with it."""

    def __init__(self, calls, dies):
        self.calls, self.dies = calls, dies

    def generate(self, body):
        name = json.loads(body)["contents"][0]["parts"][0]["text"].rsplit("\n", 1)[-1]
        if name == "13" and self.dies:
            raise ValueError("made-up crash")
        with open(f"{self.calls}/{name}-{uuid.uuid4().hex}", "w"):
            pass
        return (503, None) if name == "7" else (200, json.dumps({"candidates": [{"content": {"parts": [{"text": '{"price": "%s"}' % name}]}}]}))


def test_a_run_that_dies_is_continued_with_the_open_requests(spark, tmp_path):
    prompts = spark.createDataFrame([(1, f"u{k}", str(k)) for k in range(40)], "crawl_id BIGINT, url STRING, fragment STRING")
    prompts = prompts.withColumn("request_body", request_body(F.col("fragment")))
    log = str(tmp_path / "log")

    def run(name, dies):
        calls = tmp_path / name
        calls.mkdir()
        folder = str(calls)
        try:
            out = model_extract_with(prompts, lambda: FailingModel(folder, dies), 1, [0.0], log, round_requests=4).collect()
        except PythonException:
            out = None
        return out, {f.name.split("-")[0] for f in calls.iterdir()}

    died, _ = run("first", True)
    answered = {r.request_id for r in spark.read.parquet(log).where("status = 200").collect()}
    done, asked = run("second", False)
    assert died is None and 0 < len(answered) < 39 and len(asked) == 40 - len(answered)
    assert {r.url: r.price for r in done} == {f"u{k}": None if k == 7 else str(k) for k in range(40)}
    # Only the request that never got an answer is sent again.
    assert run("third", False)[1] == {"7"}
