"""Exported landing files and the report on landing files, on rows made up for these tests."""

import json

from tunestats.plans import etl
from tunestats.schemas import LANDING_LINES
from tunestats.sources import landing
from tunestats.sources.log import flatten_log

from conftest import rows_of

LOG = "listened_at long, recording_msid string, user_name string, track_metadata string"
META = '{"artist_name":"A\\n1","extra":{"k":[1.10,null]},\n "additional_info":{"artist_msid":"a"}}'


def test_exported_lines_hold_the_stored_documents(spark, tmp_path):
    documents = [META, None, "", "7", '[{"artist_name":"A"}]', '"{\\"artist_name\\":\\"A\\"}"', '{"artist_name":"A"},"foo":1',
                 "{'artist_name':'A'}", '{"artist_name":"A"', '{"artist_name":"A","artist_name":"B"}', "null", " {} "]
    rows = [(i, None if i % 2 else f"r\r{i}", 'u"\n ', d) for i, d in enumerate(documents)] + [(None, None, None, META)] * 2
    log = spark.createDataFrame(rows, LOG)
    target = str(tmp_path / "out")
    back = landing.export_ndjson(log, target)
    assert rows_of(back) == rows_of(flatten_log(log))
    lines = {r["listened_at"]: r for r in (json.loads(r.value) for r in spark.read.text(target).collect())}
    for i, text in enumerate(documents):
        try:
            expected = json.loads(text or "")
        except ValueError:
            expected = None
        assert lines[i]["track_metadata"] == expected
        assert (lines[i]["recording_msid"], lines[i]["user_name"]) == rows[i][1:3]
    etl.load_landing_star_schema(landing.read_landing_lines(spark, target), str(tmp_path / "model"), str(tmp_path / "staging"))
    assert spark.read.parquet(str(tmp_path / "model/listens")).count() == len(rows)


def test_file_report_counts_known_and_changed_listens(spark):
    def line(t, name, **more):
        return json.dumps({"listened_at": t, "user_name": "u", "track_metadata": {"artist_name": name}, **more})

    lines = [
        ("a", 1, line(1, "A")), ("a", 2, f"[{line(1, 'A')},{line(1, 'B')},{line(2, 'A')}]"), ("a", 3, " "), ("a", 4, "{"),
        ("a", 5, "[]"), ("a", 6, line(None, None)), ("b", 1, ""), ("c", 1, line(1, "C")),
    ]
    log = [(1, None, "u", '{"artist_name":"A"}')] * 3 + [(1, None, "u", '{"artist_name":"C"}'), (None, None, "u", None), (None, None, None, None)]
    found = landing.landing_file_report(spark.createDataFrame(lines, LANDING_LINES), spark.createDataFrame(log, LOG))
    assert rows_of(found) == [("a", 6, 1, 1, 5, 4, 1), ("b", 1, 1, 0, 0, 0, 0), ("c", 1, 0, 0, 1, 1, 0)]
    assert landing.landing_file_report(spark.createDataFrame([], LANDING_LINES), spark.createDataFrame(log, LOG)).count() == 0
