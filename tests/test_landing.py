"""Landing-line rules, the file reader and the fail-fast scan on invented lines."""

import pytest

from tunestats.plans import etl
from tunestats.sources import landing
from tunestats.schemas import LANDING_LINES
from tunestats.sources.landing import MalformedInputError

META = (
    '{"artist_name":"Art","track_name":"Song","release_name":"Rel",'
    '"additional_info":{"release_msid":"alb-1","artist_msid":"art-1","tags":[]}}'
)

# Invented landing lines, made up for this test, one per rule.
LINES = {
    1: f'{{"listened_at":1551441600,"recording_msid":"r1","user_name":"ann","track_metadata":{META}}}',
    2: "",
    3: "   ",
    4: '{"listened_at":"1551441601","user_name":1999,"track_metadata":7}',
    5: '{"listened_at":null,"user_name":"null","track_metadata":{"artist_name":"A","additional_info":5}}',
    6: '[{"listened_at":1,"user_name":"a"},{"listened_at":2,"user_name":"b"}]',
    7: '{"listened_at":1.5,"user_name":"a"}',
    8: '{"listened_at":"last night","user_name":"a"}',
    9: '{"listened_at":1,"user_name":"a"',
    10: "{'listened_at':1}",
    11: "42",
    12: '[{"listened_at":1}, 5]',
    13: '{"listened_at":1} trailing',
    14: '{"user_name":"Z\\u00f6e","unknown":{"x":1},"artist_name":"top-level only"}',
    15: "[]",
}
MALFORMED = {7, 8, 9, 10, 11, 12, 13}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("landing/f.json", n, text) for n, text in LINES.items()]
    return spark.createDataFrame(rows, LANDING_LINES)


def test_line_status(lines):
    got = {r.line_no: (r.status, r.listen_count) for r in landing.classify_lines(lines).collect()}
    for n in LINES:
        if n in (2, 3):
            assert got[n][0] == "blank"
        elif n in MALFORMED:
            assert got[n] == ("malformed", 0), n
        else:
            assert got[n][0] == "ok", n
    assert got[6] == ("ok", 2)
    assert got[15] == ("ok", 0)


def test_validate_lists_every_malformed_line(lines):
    got = {r.line_no: r.reason for r in landing.validate_ndjson(lines).collect()}
    assert set(got) == MALFORMED
    assert got[9] == "invalid JSON" and got[10] == "invalid JSON"
    assert got[11] == "not a JSON object or array of objects"


def test_fields_of_valid_lines(lines):
    classified = landing.classify_lines(lines)
    flat = {
        (r.line_no, r._pos): r
        for r in landing.flat_listens(classified, keep=("file_name", "line_no")).collect()
    }
    first = flat[(1, 0)]
    assert (first.listened_at, first.user_name, first.album_msid, first.artist_msid) == (
        1551441600, "ann", "alb-1", "art-1")
    assert (first.artist_name, first.track_name, first.album_name) == ("Art", "Song", "Rel")
    quoted = flat[(4, 0)]
    assert (quoted.listened_at, quoted.user_name, quoted.artist_name) == (1551441601, "1999", None)
    nulls = flat[(5, 0)]
    assert (nulls.listened_at, nulls.user_name, nulls.artist_name, nulls.album_msid) == (
        None, "null", "A", None)
    assert [flat[(6, 0)].user_name, flat[(6, 1)].user_name] == ["a", "b"]
    escaped = flat[(14, 0)]
    assert escaped.user_name == "Zöe" and escaped.artist_name is None


def test_scan_fails_on_malformed_line(lines):
    with pytest.raises(Exception, match="malformed landing line"):
        landing.scan_ndjson(lines).count()


def test_scan_reads_clean_lines(lines):
    clean = lines.where(~lines.line_no.isin(list(MALFORMED)))
    got = landing.scan_ndjson(clean).collect()
    assert len(got) == 6
    meta = [r.track_metadata for r in got if r.user_name == "ann"][0]
    assert '"release_msid":"alb-1"' in meta.replace(" ", "")


def test_star_schema_load_fails_and_writes_nothing(spark, lines, tmp_path):
    with pytest.raises(MalformedInputError):
        etl.load_landing_star_schema(lines, str(tmp_path / "tables"), str(tmp_path / "staging"))
    assert not (tmp_path / "tables").exists()


def test_quarantine_load(spark, lines, tmp_path):
    result = etl.load_landing_with_quarantine(
        lines, str(tmp_path / "tables"), str(tmp_path / "staging"))
    assert result.counts == {"loaded_lines": 6, "quarantined_lines": 7}
    assert spark.read.parquet(result.tables["line_counts"]).first().asDict() == result.counts
    assert result.fact.count() == 6
    quarantine = spark.read.parquet(result.tables["quarantine"])
    assert {r.line_no for r in quarantine.collect()} == MALFORMED


def test_read_landing_lines_numbers_lines_across_splits(spark, tmp_path):
    folder = tmp_path / "landing" / "2023-01-02"
    folder.mkdir(parents=True)
    texts = {
        "a.json": [f'{{"listened_at":{i},"user_name":"u{i}"}}' for i in range(2000)],
        "b.json": ["", '{"listened_at":5}', "  ", '{"listened_at":6}'],
    }
    for name, content in texts.items():
        (folder / name).write_text("\n".join(content) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = landing.read_landing_lines(spark, str(tmp_path / "landing"), base=f"file:{tmp_path}")
        rows = {(r.file_name, r.line_no): r.line for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = {
        (f"landing/2023-01-02/{name}", i + 1): text
        for name, content in texts.items()
        for i, text in enumerate(content)
    }
    assert rows == expected


def test_read_ndjson_from_files(spark, tmp_path):
    good = tmp_path / "good"
    good.mkdir()
    (good / "a.json").write_text('{"listened_at":"7","user_name":5}\n\n[{"listened_at":8}]\n')
    rows = sorted(map(tuple, landing.read_ndjson(spark, str(good)).collect()), key=str)
    assert rows == [(7, None, "5", None), (8, None, None, None)]
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "b.json").write_text('{"listened_at":1}\n{"listened_at":2.5}\n')
    with pytest.raises(Exception, match="b.json:2"):
        landing.read_ndjson(spark, str(bad)).collect()


def test_quarantine_status_lazy_and_staged_agree(lines, tmp_path):
    lazy = sorted(map(tuple, landing.quarantine_status(lines).collect()))
    staged = etl.stage_landing(lines, str(tmp_path / "staging"))
    assert sorted(map(tuple, etl.staged_status(staged).collect())) == lazy
    assert dict((r[1], r[2]) for r in lazy)[12] == "quarantined"


def test_fail_fast_loads_on_clean_lines(spark, lines, tmp_path):
    clean = lines.where(~lines.line_no.isin(list(MALFORMED)))
    star = etl.load_landing_star_schema(clean, str(tmp_path / "star"), str(tmp_path / "s1"))
    assert star.fact.count() == 6 and sorted(star.written) == [
        "albums", "artists", "listens", "tracks", "users"]
    assert star.fact.columns == ["recording_msid", "listened_at", "user_name", "album_msid",
                                 "artist_msid", "track_name"]
    album = etl.load_landing_album_model(clean, str(tmp_path / "album"), str(tmp_path / "s2"))
    assert "artist_msid" not in album.fact.columns and album.fact.count() == 6
    artists = spark.read.parquet(album.tables["artists"])
    assert artists.columns == ["artist_name", "album_msid"]
    with pytest.raises(etl.TargetExistsError):
        etl.load_landing_album_model(clean, str(tmp_path / "album"), str(tmp_path / "s3"))


def test_landing_files_round_trip_exactly(spark, sf_small, tmp_path):
    table = spark.read.parquet(f"{sf_small}/listen_lines.parquet")
    files = {}
    for r in table.collect():
        files.setdefault(r.file_name, {})[r.line_no] = r.line
    for name, by_no in files.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(by_no[i] for i in range(1, max(by_no) + 1)) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        back = landing.read_landing_lines(spark, str(tmp_path / "landing"), base=f"file:{tmp_path}")
        got = sorted(map(tuple, back.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == sorted(map(tuple, table.collect()))


def test_windows_line_endings_load_the_same(spark, tmp_path):
    from tunestats.streaming import log_stream

    # Invented landing file with CRLF line endings and a blank CRLF line.
    folder = tmp_path / "crlf"
    folder.mkdir()
    (folder / "a.json").write_bytes(b'{"listened_at":1,"user_name":"a"}\r\n\r\n[{"listened_at":"2"}]\r\n')
    batch = landing.classify_lines(landing.read_landing_lines(spark, str(folder)))
    assert sorted((r.line_no, r.status, r.listen_count) for r in batch.collect()) == [
        (1, "ok", 1), (2, "blank", 0), (3, "ok", 1)]
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    log_stream.run_to_end(
        log_stream.incremental_landing_load(log_stream.read_landing_stream(spark, str(folder)), out, ck))
    assert sorted(r.listened_at for r in log_stream.loaded_listens(spark, out).collect()) == [1, 2]
