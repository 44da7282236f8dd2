"""Known answers for damaged observation lines, numbers ending in a line break, and missing sensor lists."""

from tidepool.functions.text import is_numeric_raw
from tidepool.operators.catalog import catalog_entries
from tidepool.sources.obs_csv import parse_observation_lines


def _parsed(spark, *lines):
    rows = [("a/x.csv", i, line) for i, line in enumerate(lines)]
    readings, quarantine = parse_observation_lines(spark.createDataFrame(rows, "path string, line_no int, line string"))
    return ([(r.line_no, r.field, r.raw) for r in readings.orderBy("line_no", "field_pos").collect()],
            [(r.line_no, r.reason) for r in quarantine.orderBy("line_no").collect()])


def test_quotes_are_read_from_the_left(spark):
    got, bad = _parsed(spark, ",a.1,b.1", '1609459200,5,"x,7', '1609459201,"p,""q""",', '1609459202,"p",q,r')
    assert got == [(1, "a.1", "5"), (1, "b.1", "x,7"), (2, "a.1", 'p,"q"'), (2, "b.1", None)]
    assert bad == [(3, "cell_count")]


def test_one_carriage_return_is_removed(spark):
    got, _ = _parsed(spark, ",a.1\r", "1609459200,5\r\r", "1609459201,6\r")
    assert got == [(1, "a.1", "5\r"), (2, "a.1", "6")]


def test_an_index_beyond_all_timestamps_is_quarantined(spark):
    got, bad = _parsed(spark, ",a.1", "1609459200000000000,5", "99999999999999999999,5", "1609459200,5")
    assert got == [(3, "a.1", "5")] and bad == [(1, "bad_index"), (2, "bad_index")]


def test_a_line_break_is_no_part_of_a_number(spark):
    rows = spark.createDataFrame([("5\n",), (" 5 ",), ("5",)], "raw string")
    assert [r[0] for r in rows.select(is_numeric_raw(rows.raw)).collect()] == [False, True, True]


def test_missing_lists_leave_other_sensors(spark):
    variables = "array<struct<name:string,values:array<string>>>"
    schema = (f"dataset string, path string, time array<bigint>, root {variables}, "
              f"payloads array<struct<name:string,sensors:array<struct<name:string,variables:{variables}>>>>")
    payloads = [("p0", None), ("p1", [("s0", None), ("s1", [("wind", ["1"])])])]
    found = catalog_entries(spark.createDataFrame([("d", "p", [0], [], payloads)], schema))
    assert [r.path for r in found.where("kind = 'sensor'").collect()] == ["p1.s1.wind"]
