"""The landing-line rules checked against a brute-force Python classifier.

The classifier below states the rules with Python's own strict JSON parser;
Spark's classification must agree with it line by line, on the given tables
and on generated lines with random damage.
"""

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tunestats.schemas import LANDING_LINES
from tunestats.sources import landing

INT64 = (-(2**63), 2**63 - 1)


def _reject_constant(name):
    raise ValueError(name)


def brute_force_status(line: str) -> tuple[str, int]:
    """('blank' | 'ok' | 'malformed', number of listens) for one line."""
    if line.strip() == "":
        return "blank", 0
    try:
        value = json.loads(line, parse_constant=_reject_constant)
    except ValueError:
        return "malformed", 0
    if isinstance(value, dict):
        listens = [value]
    elif isinstance(value, list) and all(isinstance(v, dict) for v in value):
        listens = value
    else:
        return "malformed", 0
    for listen in listens:
        t = listen.get("listened_at")
        if t is None:
            continue
        if isinstance(t, bool):
            return "malformed", 0
        if isinstance(t, int) and INT64[0] <= t <= INT64[1]:
            continue
        if isinstance(t, str) and re.fullmatch(r"-?[0-9]+", t) and INT64[0] <= int(t) <= INT64[1]:
            continue
        return "malformed", 0
    return "ok", len(listens)


def _spark_status(spark, lines):
    rows = [("f", i + 1, text) for i, text in enumerate(lines)]
    df = spark.createDataFrame(rows, LANDING_LINES)
    got = {r.line_no: (r.status, r.listen_count) for r in landing.classify_lines(df).collect()}
    return [got[i + 1] for i in range(len(lines))]


def test_given_landing_lines_match_brute_force(spark, data_root):
    for dataset in ("sf0.01", "odd"):
        df = spark.read.parquet(f"{data_root}/{dataset}/listen_lines.parquet")
        got = {(r.file_name, r.line_no): (r.status, r.listen_count)
               for r in landing.classify_lines(df).collect()}
        for r in df.collect():
            assert got[(r.file_name, r.line_no)] == brute_force_status(r.line), r.line[:120]


# Generated lines: valid listens with assorted times and names, then damage.
TIMES = st.one_of(
    st.integers(min_value=-(2**40), max_value=2**40).map(str),
    st.integers(min_value=0, max_value=2**40).map(lambda v: json.dumps(str(v))),
    st.sampled_from(["null", "1.5", "1e3", '"last night"', '"12a"', '" 5"', "true",
                     '"-7"', "99999999999999999999", "[1]", '{"a":1}']),
)
NAMES = st.one_of(st.text(max_size=8).map(json.dumps), st.sampled_from(["1999", "null", '"Zo\\u00eb"']))


@st.composite
def listen_objects(draw):
    parts = []
    if draw(st.booleans()):
        parts.append(f'"listened_at":{draw(TIMES)}')
    parts.append(f'"user_name":{draw(NAMES)}')
    if draw(st.booleans()):
        parts.append('"track_metadata":{"artist_name":"A","additional_info":{"artist_msid":"x"}}')
    order = draw(st.permutations(parts))
    return "{" + ",".join(order) + "}"


@st.composite
def landing_lines(draw):
    kind = draw(st.sampled_from(["object", "array", "blank", "scalar"]))
    if kind == "blank":
        return draw(st.sampled_from(["", " ", "\t", "   "]))
    if kind == "scalar":
        return draw(st.sampled_from(["42", '"text"', "null", "[1,2]", "[]", "true"]))
    if kind == "object":
        line = draw(listen_objects())
    else:
        line = "[" + ",".join(draw(st.lists(listen_objects(), min_size=1, max_size=3))) + "]"
    damage = draw(st.sampled_from(["none", "none", "truncate", "quotes", "garbage"]))
    if damage == "truncate":
        line = line[: draw(st.integers(min_value=1, max_value=max(1, len(line) - 1)))]
    elif damage == "quotes":
        line = line.replace('"', "'")
    elif damage == "garbage":
        line = line + " x"
    return line


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(landing_lines(), min_size=1, max_size=12))
def test_generated_lines_match_brute_force(spark, lines):
    assert _spark_status(spark, lines) == [brute_force_status(line) for line in lines]
