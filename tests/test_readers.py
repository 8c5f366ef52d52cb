"""Reader and column rules on small invented files."""

import datetime as dt
import json

from paddock.functions.columns import combine_date_time, digits_to_int, full_name
from paddock.plans.ingest import clean_drivers, clean_races
from paddock.plans.quality import load_lines
from paddock.sources.readers import ddl, read_batch, read_csv, read_json, read_lines, register_external
from paddock.sources.schemas import RAW_SCHEMAS, with_file_date


def test_csv_binds_by_position_and_pads_short_rows(spark, tmp_path):
    # Made-up circuits: the header is in another order, one row is short, one long.
    path = tmp_path / "circuits.csv"
    path.write_text(
        "name,circuitId,x,y,z,lat,lng,alt,url\n"
        "1,ring,Ring,Town,Land,1.5,2.5,\\N,u\n"
        "2,short,Short\n"
        "3,long,Long,T,L,1,2,3,u,extra\n"
    )
    rows = read_csv(spark, str(path), RAW_SCHEMAS["circuits"], header=True).orderBy("circuitId").collect()
    assert [r.circuitId for r in rows] == [1, 2, 3]
    assert rows[0].alt is None and rows[0].name == "Ring"
    assert rows[1].location is None and rows[1].url is None
    assert rows[2].url == "u"


def test_untyped_csv_is_all_text(spark, tmp_path):
    path = tmp_path / "races.csv"
    path.write_text("raceId,year\n1,2020\n")
    df = read_csv(spark, str(path), None, header=True)
    assert df.dtypes == [("raceId", "string"), ("year", "string")]
    headerless = read_csv(spark, str(path), None, header=False)
    assert headerless.columns == ["_c0", "_c1"]


def test_json_lines_rules(spark, tmp_path):
    # Made-up teams: a number in a text column keeps its text, a quoted number in
    # an integer column becomes NULL, and a broken line becomes an all-NULL row.
    path = tmp_path / "constructors.json"
    path.write_text(
        '{"constructorId": 1, "constructorRef": 22.10, "name": "Red"}\n'
        '{"constructorId": "7", "name": "Blue"}\n'
        "{broken\n"
    )
    rows = read_json(spark, str(path), ddl(RAW_SCHEMAS["constructors"])).collect()
    assert rows[0].constructorRef == "22.10"
    assert rows[1].constructorId is None and rows[1].name == "Blue"
    assert all(v is None for v in rows[2])


def test_multiline_json_array_gives_one_row_per_element(spark, tmp_path):
    path = tmp_path / "pit_stops.json"
    path.write_text(json.dumps([{"raceId": 1, "driverId": 2, "stop": 1}, {"raceId": 1, "driverId": 3, "stop": 2}], indent=2))
    df = read_json(spark, str(path), RAW_SCHEMAS["pit_stops"], multiline=True)
    assert sorted(r.stop for r in df.collect()) == ["1", "2"]


def test_dated_batch_and_external_table(spark, tmp_path):
    drop = tmp_path / "2021-03-21"
    drop.mkdir()
    (drop / "drivers.json").write_text(
        '{"driverId": 1, "name": {"forename": "Ada", "surname": " Vale"}, "code": "\\\\N"}\n'
    )
    df = read_batch(spark, str(tmp_path), "2021-03-21", "drivers")
    expected = with_file_date(RAW_SCHEMAS["drivers"])
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in expected]
    row = clean_drivers(df).first()
    assert row.name == "Ada  Vale" and row.code == "\\N" and row.file_date == "2021-03-21"
    spark.sql("CREATE DATABASE IF NOT EXISTS reader_tests")
    register_external(
        spark, "reader_tests.drivers", "json", str(drop / "drivers.json"), RAW_SCHEMAS["drivers"],
        replace=True,
    )
    assert spark.table("reader_tests.drivers").count() == 1


def test_race_start_time_rules(spark):
    rows = [
        (dt.date(2020, 7, 5), "13:10:00"),
        (dt.date(2020, 7, 5), "\\N"),
        (dt.date(2020, 7, 5), ""),
        (dt.date(2020, 7, 5), "15:00"),
        (dt.date(2020, 7, 5), None),
    ]
    df = spark.createDataFrame(rows, "date date, time string")
    out = [r.ts for r in df.select(combine_date_time("date", "time").alias("ts")).collect()]
    assert out[0] == dt.datetime(2020, 7, 5, 13, 10)
    assert out[1:] == [None, None, None, None]


def test_clean_races_keeps_six_columns(spark):
    raw = spark.createDataFrame(
        [(1, 2020, 1, 4, "GP", dt.date(2020, 7, 5), "\\N", "u", "2021-03-21")],
        with_file_date(RAW_SCHEMAS["races"]),
    )
    assert clean_races(raw).columns == [
        "race_id", "race_year", "round", "circuit_id", "name", "race_timestamp"
    ]


def test_full_name_and_digits(spark):
    df = spark.createDataFrame([("Ada", "Vale", " 12 "), (None, "Kim", "R"), ("Cy", None, "")],
                               "f string, s string, laps string")
    rows = df.select(full_name("f", "s").alias("n"), digits_to_int("laps").alias("l")).collect()
    assert [(r.n, r.l) for r in rows] == [("Ada Vale", 12), (None, None), (None, None)]


def test_lap_time_text_to_milliseconds(spark):
    from paddock.functions.columns import lap_time_ms

    df = spark.createDataFrame(
        [("1:23.456",), ("59.001",), (" 2:00.000 ",), ("\\N",), ("",), ("1:2.3",), (None,)], "t string"
    )
    assert [r.ms for r in df.select(lap_time_ms("t").alias("ms")).collect()] == [
        83456, 59001, 120000, None, None, None, None
    ]


def test_broken_lines_are_kept_beside_the_rows(spark, tmp_path):
    # Made-up laps and results; some lines are broken on purpose.
    laps = ["1,2,3,4,1:30.000,90000", "1,2,4", "1,2,x,4,1:30.000,90000", '1,2,5,"1 ",,', "", "1,2,3,4,5,6,7", "1,2,4"]
    results = ['{"resultId":1,"raceId":7,"position":null}', '{"resultId":', '{"resultId":2,"raceId":"x"}', "{}", "text"]
    for date, extra in (("2021-01-01", []), ("2021-01-02", ["1,2,4"])):
        (tmp_path / date / "lap_times").mkdir(parents=True)
        (tmp_path / date / "lap_times" / "part.csv").write_text("\n".join(laps + extra) + "\n")
        (tmp_path / date / "results.json").write_text("\n".join(results))
    found = load_lines(spark, str(tmp_path), ["2021-01-01", "2021-01-02"], ("lap_times", "results"), str(tmp_path / "tables"))
    lines = {(r.dataset, r.file_date, r.line): r.lines for r in found.collect()}
    for date, short in (("2021-01-01", 2), ("2021-01-02", 3)):
        assert lines.pop(("lap_times", date, "1,2,4")) == short
        for line in (laps[2], laps[5]):
            assert lines.pop(("lap_times", date, line)) == 1
        for line in (results[1], results[2], results[4]):
            assert lines.pop(("results", date, line)) == 1
    assert not lines
    kept = spark.read.parquet(str(tmp_path / "tables" / "lap_times")).where("file_date = '2021-01-01'").orderBy("lap").collect()
    assert [(r.lap, r.position, r.milliseconds) for r in kept] == [(3, "4", 90000), (5, "1 ", None)]
    rows = read_lines(spark, [str(tmp_path / "2021-01-01" / "results.json")], RAW_SCHEMAS["results"], "json")
    assert sorted((r.resultId or 0, r.raceId) for r in rows.where("broken_line IS NULL").collect()) == [(0, None), (1, 7)]
