"""Reading text and CSV files: line numbers across splits, typed flows, and repeated loading. All files are made up for these tests."""

import random

import pytest

from flowsentry.schemas import FLOW_SCHEMA
from flowsentry.sources.flow_files import import_flow_files
from flowsentry.sources.text_files import read_lines


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "100")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_lines_are_numbered_across_splits(spark, tmp_path, small_splits):
    chance = random.Random(1)
    files = {
        "many.csv": [",".join(chance.choice(["1", "", '"a b"', "é", "٣"]) for _ in range(chance.randrange(30))) for _ in range(2000)],
        "long.csv": ["x" * 5000, "", " y \r", "z" * 3000, "", ""],
        "empty.csv": [],
        "one.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{x}\n" for x in lines).encode())
    rows = read_lines(spark, str(tmp_path))
    found = {}
    for r in rows.collect():
        found.setdefault(r["file_path"].rsplit("/", 1)[1], {})[r["line_no"]] = r["line"]
    assert found == {name: dict(enumerate(lines, 1)) for name, lines in files.items() if lines}
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20


def _flow(i: int, **values: str) -> dict[str, str]:
    row = {f.name: '"t"' if f.dataType.simpleString() == "string" else "1.5" for f in FLOW_SCHEMA}
    row |= {"id": str(i), "user_id": "", "label": "1", "event_time": f"2026-03-0{i % 3 + 1}T00:00:00.000001Z", "received_at": "2026-03-05T10:00:00Z"}
    return row | values


def test_flow_files_load_once(spark, tmp_path):
    flows = [_flow(1, proto='""', service="", dur="1.7976931348623157E308"), _flow(2, state='"a ""b"", c "', rate="NaN", sload="-Infinity"),
             _flow(3), _flow(3), _flow(4, event_time=""), _flow(5, dur="n/a"), _flow(6, label="1.0"), _flow(7, event_time="2026-03-01"), _flow(8, dur="1d")]
    backwards = FLOW_SCHEMA.names[::-1] + ["extra"]
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.csv").write_text("\n".join([",".join(FLOW_SCHEMA.names), *[",".join(f.values()) for f in flows], "9,too,short", ""]))
    (folder / "b.csv").write_text("\r\n".join([",".join(backwards), ",".join([*_flow(10, proto='"last"').values()][::-1] + ["?"]), ""]))
    (folder / "c.csv").write_text("id,dur\n11,1.0\n")
    store = str(tmp_path / "store")
    first = import_flow_files(spark, str(folder), store)
    again = import_flow_files(spark, str(folder), store)
    assert (first["added"], first["rejected"], again["added"], again["rejected"]) == (5, 6, 0, 6)
    found = {r["id"]: r for r in spark.read.parquet(store).collect()}
    assert sorted(found) == [1, 2, 3, 4, 10] and found[10]["proto"] == "last" and found[4]["event_date"] is None
    assert (found[1]["proto"], found[1]["service"], found[1]["dur"], found[1]["user_id"]) == ("", None, 1.7976931348623157e308, None)
    assert (found[2]["state"], str(found[2]["rate"]), found[2]["sload"]) == ('a "b", c ', "nan", float("-inf"))
    assert found[2]["event_time"].microsecond == 1
    reasons = {(r["file_path"][-5:], r["line_no"]): r["reason"] for r in spark.read.parquet(first["rejected_path"]).collect()}
    assert reasons == {("a.csv", 7): "dur", ("a.csv", 8): "label", ("a.csv", 9): "event_time", ("a.csv", 10): "dur", ("a.csv", 11): "fields", ("c.csv", 2): "header"}
