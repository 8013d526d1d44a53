"""Input that breaks the usual shape: joined JSON values, tables of many files, many light users.

All listens are made up for the tests.
"""

import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tunestats.operators import sketches
from tunestats.plans import etl, jobs
from tunestats.sources import landing, log


def _listen(user: str, at: int = 1551441600, **more) -> str:
    metadata = {"artist_name": "A", "track_name": "T", "additional_info": {"artist_msid": "a1"}}
    return json.dumps({"listened_at": at, "recording_msid": "r", "user_name": user, "track_metadata": metadata} | more)


def test_more_than_one_value_on_a_line_is_malformed(spark):
    one = _listen("u")
    texts = [one, f" [{one}] ", f"{one}{one}", f"{one},{one}", f"{one} x", f"[{one}],[{one}]", f"{one} }}", "[]", f"{one}]", f"{one}] x}}", f"[{one}]]"]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")
    found = {r["line_no"]: r["status"] for r in landing.classify_lines(lines).collect()}
    assert found == {0: "ok", 1: "ok", 2: "malformed", 3: "malformed", 4: "malformed", 5: "malformed", 6: "malformed", 7: "ok", 8: "malformed", 9: "malformed", 10: "malformed"}


def test_metadata_keeps_its_json_type(spark):
    values = ["abc", 5, None, {"track_name": "T"}, '{"track_name": "T"}']
    lines = spark.createDataFrame(
        [("f", i, _listen("u", track_metadata=v)) for i, v in enumerate(values)], "file_name string, line_no long, line string"
    )
    texts = [r["track_metadata"] for r in landing.scan_ndjson(lines).collect()]
    assert [t if t is None else json.loads(t) for t in texts] == values
    flat = landing.flat_listens(landing.classify_lines(lines), keep=("line_no",)).collect()
    assert {r["line_no"]: r["track_name"] for r in flat} == {0: None, 1: None, 2: None, 3: "T", 4: None}


def test_metadata_of_the_log_must_be_one_object(spark):
    texts = ['{"artist_name":"A","additional_info":7}', '{"artist_name":"A"} more', '{"artist_name":"A"}{}', '{"artist_name":"A"}] x', "[]", "7", "", None]
    rows = spark.createDataFrame([(1, "r", "u", t) for t in texts], "listened_at long, recording_msid string, user_name string, track_metadata string")
    assert [r["artist_name"] for r in log.flatten_log(rows).collect()] == ["A", *[None] * 7]


# Metadata that is not one JSON object, or that repeats a key, with the artist it gives.
ODD_METADATA = [
    ('{"artist_name":"A"}', "A"),
    ('"{\\"artist_name\\":\\"A\\"}"', None),
    ('{"artist_name":"A","artist_name":"B"}', "B"),
    ('{"artist_name":"A","additional_info":[1]}', "A"),
    ('[{"artist_name":"A"}]', None),
    ('{"artist_name":12345678901234567890123}', "12345678901234567890123"),
    ("7", None),
    ("null", None),
]


def _odd_lines(spark):
    rows = [
        ("f", i, f'{{"listened_at":1551441600,"recording_msid":"{i}","user_name":"u","track_metadata":{text}}}')
        for i, (text, _) in enumerate(ODD_METADATA)
    ]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def _artists(df) -> dict:
    return {int(r["recording_msid"]): r["artist_name"] for r in df.collect()}


def test_odd_metadata_gives_the_same_through_every_load(spark, tmp_path):
    expected = {i: artist for i, (_, artist) in enumerate(ODD_METADATA)}
    lines = _odd_lines(spark)
    assert _artists(landing.flat_listens(landing.classify_lines(lines))) == expected
    for strict in (False, True):
        assert _artists(etl.staged_listens(etl.stage_landing(lines, str(tmp_path), strict))) == expected
    stored = etl.load_landing_star_schema(lines, f"{tmp_path}/star", str(tmp_path)).tables
    names = {r["artist_name"] for r in spark.read.parquet(stored["artists"]).collect()}
    assert names == set(expected.values())
    log_rows = spark.createDataFrame(
        [(1, str(i), "u", text) for i, (text, _) in enumerate(ODD_METADATA)],
        "listened_at long, recording_msid string, user_name string, track_metadata string",
    )
    assert _artists(log.flatten_log(log_rows)) == expected
    scanned = {int(r["recording_msid"]): r["track_metadata"] for r in landing.scan_ndjson(lines).collect()}
    assert {i: t and json.loads(t) for i, t in scanned.items()} == {
        i: json.loads(text) for i, (text, _) in enumerate(ODD_METADATA)
    }


def test_text_cut_from_a_larger_object_is_refused(spark):
    """A sender that cuts one piece too many leaves keys of the outer object behind."""
    rest = [',"foo":1', '],"x":[2', '],[{}', ']],"x":[[1', '],[{}]]', '],[{"_end":"1"}]]']
    rows = spark.createDataFrame(
        [(1, "r", "u", f'{{"artist_name":"A"}}{r}') for r in rest],
        "listened_at long, recording_msid string, user_name string, track_metadata string",
    )
    assert {r["artist_name"] for r in log.flatten_log(rows).collect()} == {None}
    texts = [start + r for r in rest for start in (_listen("u"), f"[{_listen('u')}]")]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")
    assert {r["status"] for r in landing.classify_lines(lines).collect()} == {"malformed"}


def test_a_malformed_line_stops_a_strict_load_before_anything_is_stored(spark, tmp_path):
    lines = _odd_lines(spark).union(spark.createDataFrame([("g", 5, "{'listened_at': 1}")], "a string, b long, c string"))
    for load in (etl.load_landing_star_schema, etl.load_landing_album_model):
        with pytest.raises(landing.MalformedInputError, match="^malformed landing line g:5: invalid JSON"):
            load(lines, f"{tmp_path}/tables", f"{tmp_path}/staging")
    assert not (tmp_path / "tables").exists()


def test_streams_read_a_table_of_several_files(spark, data_root, tmp_path):
    table = spark.read.parquet(f"{data_root}/sf0.001/listen_log.parquet")
    table.repartition(3).write.parquet(f"{tmp_path}/listen_log.parquet")
    whole = rows_of(jobs.stream_listens_per_user(spark, f"{data_root}/sf0.001"))
    assert whole and rows_of(jobs.stream_listens_per_user(spark, str(tmp_path))) == whole
    assert jobs.stream_flatten_log(spark, str(tmp_path)).count() == table.count()


def test_top_users_among_many_light_ones(spark):
    hot = spark.range(5000).select(F.lit("hot").alias("user_name"))
    light = spark.range(20000).select(F.col("id").cast("string").alias("user_name"))
    found = sketches.approx_top_users(hot.union(light), k=10).collect()
    assert len(found) == 10 and found[0]["user_name"] == "hot"
    assert 5000 - 25000 / 2001 <= found[0]["estimated_listens"] <= 5000


def test_more_top_users_than_the_usual_number_of_counters(spark):
    users = spark.range(3000).coalesce(1).select(F.col("id").cast("string").alias("user_name"))
    assert sketches.approx_top_users(users, k=2500).count() == 2500


def test_load_files_by_path_then_report_and_query(spark, tmp_path):
    files = tmp_path / "files"
    files.mkdir()
    (files / "a.json").write_text("\n".join([_listen("u"), _listen("u", 1551441700), _listen("v")]) + "\n")
    target = f"{tmp_path}/target"
    found = jobs.load_and_report(spark, "", path=str(files), target=target).where("report = 'top_users'").collect()
    assert {r["user_name"]: r["number_of_listens"] for r in found} == {"u": 2, "v": 1}
    sql = "SELECT count(*) AS n FROM listens WHERE user_name = :who"
    assert jobs.sql_over_model(spark, "", sql=sql, args={"who": "u"}, target=target).first()["n"] == 2
