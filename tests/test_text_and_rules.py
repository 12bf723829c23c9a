"""Name normalisation, line parsers and the catalog's feature rules."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tunecast.functions import features as fx
from tunecast.functions.text import normalize_text, tokens
from tunecast.sources import text as tx


def col_values(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_text_examples(spark):
    got = col_values(spark, [" I Can't  Go ", "AC/DC", "a - b", "!!!", "a\tb", "\tZoë\t",
                             "a’b¿c$+", None, "Ça  VA"], normalize_text)
    assert got == ["i cant go", "acdc", "a b", "", "a\tb", "zoë", "a’b¿c", None, "ça va"]


def test_normalize_text_is_idempotent(spark):
    values = ["  Hello,  World!! ", "x\t\ty", "Ünïcode ’quotes’", "---"]
    once = col_values(spark, values, normalize_text)
    twice = col_values(spark, once, normalize_text)
    assert once == twice


def test_tokens_drop_empty_parts(spark):
    got = col_values(spark, ["a  b", "", "solo", "a\tb c"], tokens)
    assert got == [["a", "b"], [], ["solo"], ["a", "b", "c"]]


def test_request_lines(spark):
    lines = ["The Copper Lanterns ; Winter Harbour!", "mira voss;golden static;123", "mira voss",
             "", "a;;c", ";title only", "x; ", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, line string")
    artist, title = tx.parse_request_line("line")
    got = [(r[0], r[1]) for r in df.orderBy("i").select(artist, title).collect()]
    assert got == [("the copper lanterns", "winter harbour"), ("mira voss", "golden static"),
                   ("mira voss", None), ("", None), ("a", None), ("", "title only"),
                   ("x", ""), ("", None)]


def test_redelivered_requests_count_once(spark):
    rows = [(1, "a;b", None), (2, "c;d", None), (2, "c;d", None)]
    df = spark.createDataFrame(rows, "request_id bigint, line string, received_at timestamp")
    assert tx.parse_requests(df).count() == 2


def test_extract_mismatches(spark):
    # Made-up log lines.
    lines = ["bad: <SO1 TR1> x != y", "<SO2>", "no brackets SO3 TR3", "", "# comment",
             "ERROR: <SO4  TR4> a <b> c", "<SO1 TR1> again"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = sorted(tuple(r) for r in tx.extract_mismatches(df).collect())
    assert got == [("SO1", "TR1"), ("SO1", "TR1"), ("SO2", None), ("SO4", "TR4")]


def _song_line(**over):
    fields = ["TRA", "md5", "0.1", "200.5", "22050", "210.0", "-7.5", "120.0", "5", "0.5", "1",
              "0.4", "4", "0.3", "0.0", "0.0", " ARX ", " Some Artist ", "", "0.6", "0.4", "",
              " Rel ", " SOX ", " Title ", "0.5", "1999"]
    for pos, value in over.items():
        fields[int(pos[1:])] = value
    return ";".join(fields)


def test_lenient_song_reader(spark):
    # Made-up export lines: a header, an empty line, a short line and bad numbers.
    lines = ["track_id;audio_md5;rest", "", "TRS;only;25;fields" + ";x" * 21,
             _song_line(), _song_line(f6="loud", f7="", f8="1.0", f25="nan"),
             _song_line(f6="NaN", f5="n/a")]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    rows = tx.read_songs_lenient(df).collect()
    assert len(rows) == 3
    first, bad, special = rows
    assert first.artist_name == "Some Artist" and first.title == "Title" and first.key == 5
    assert (bad.loudness, bad.tempo, bad.key, bad.song_hotttnesss) == (-1000000.0, -1.0, -1, -1000.0)
    assert math.isnan(special.loudness) and special.duration == -1000.0


def test_strict_song_reader(spark):
    lines = [tx.SONG_HEADER, _song_line(), _song_line(f6="nan", f8="1.0"),
             _song_line() + ";extra", "TRZ;short"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    rows = tx.read_song_export(df).collect()
    assert len(rows) == 2
    assert rows[0].artist_name == " Some Artist " and rows[0].year == 1999
    assert rows[1].loudness is None and rows[1].key is None


def test_feature_rule_boundaries(spark):
    h = col_values(spark, [0.1, 0.11, 1.0, -3.0, None, float("nan")], fx.clean_hotness, "double")
    assert h == [0.0, 0.11, 0.0, 0.0, None, None]
    df = spark.createDataFrame([(1, 0.0), (5, None), (0, 0.5), (None, 0.5)], "p bigint, h double")
    assert [r[0] for r in df.select(fx.played_flag("p", "h")).collect()] == [1, 0, 0, 0]
    d = spark.createDataFrame([(0.0, v) for v in [59.9, 60.0, 179.9, 180.0, 480.0, None]],
                              "a double, b double")
    assert [r[0] for r in d.select(fx.duration_band("a", "b")).collect()] == [0, 1, 1, 2, 0, None]
    w = spark.createDataFrame(
        [(1000, c) for c in ["poor", "average", "good", "very good", "excellent", "Very Good",
                             " good", "", None]], "d bigint, c string")
    got = [r[0] for r in w.select(fx.weighted_downloads("d", "c")).collect()]
    assert got == [100.0, 500.0, 750.0, 900.0, 1000.0, 0.0, 0.0, 0.0, None]


def test_validity_flags_never_null(spark):
    df = spark.createDataFrame(
        [(0.0, 1.0, 1.0, 1.0, 1.0, 0, "t"), (None, None, None, None, None, None, None),
         (-5.0, 10.0, 0.0, 0.2, 0.3, -1, " "), (-1000000.0, -1.0, 2.0, 0.0, 0.0, 3, "")],
        "loudness double, duration double, tempo double, artist_familiarity double, "
        "artist_hotttnesss double, key int, title string")
    got = [tuple(r) for r in df.select(*fx.validity_flags()).collect()]
    assert got == [(False, True, True, True, True, True, True),
                   (False, False, False, False, False, False, False),
                   (True, True, False, True, True, False, True),
                   (False, False, True, False, False, True, False)]
