from hypothesis import strategies as st
from brickyard.plans import listing_topic, profile_jobs
from brickyard.schemas import LISTING_FIELDS

text = st.one_of(st.none(), st.just(""), st.text(max_size=12))
pictures = st.one_of(st.none(), st.lists(st.text(min_size=1, max_size=8), max_size=3))
record = st.fixed_dictionaries({f: (pictures if f == "pictures" else text) for f in LISTING_FIELDS})


def python_nodes(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [n for n in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas") if n in plan]


def test_topic_and_profile_jobs_stay_in_the_jvm(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    for df in (
        listing_topic.current_listings(spark, sf),
        listing_topic.listing_rejects(spark, sf),
        listing_topic.listing_history(spark, sf),
        profile_jobs.profile_rejects(spark, sf),
        profile_jobs.latest_profile_per_username(spark, sf),
    ):
        assert python_nodes(df) == []


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned_and_filters_pushed(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    plan = executed_plan(listing_topic.listings_as_of(spark, sf))
    assert "PushedFilters: [IsNotNull(timestamp), LessThan(timestamp," in plan
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint,timestamp:timestamp>" in plan
    # One JSON parse per message: the reject filter must not carry its own copy of from_json.
    current = executed_plan(listing_topic.current_listings(spark, sf))
    assert current.count("from_json") == 1
