import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskbands.sources.returns_files import (
    RETURNS_COLUMNS,
    classify_return_lines,
    parse_return_lines,
    read_returns_csv,
    read_text_lines,
    write_returns_csv,
)

HEADER = "Date,High,Low,Open,Close,Volume,Adj Close,Symbol,Pct_Change"


def lines_df(spark, lines, path="returns/T.csv"):
    return spark.createDataFrame([(path, i + 1, line) for i, line in enumerate(lines)],
                                 "path string, line_no bigint, line string")


def test_parse_keeps_typed_rows_and_drops_headers(spark):
    # Made-up returns lines, with a carriage return, spaces and blank prices.
    lines = [HEADER + "\r", "2024-01-03, 10.5 ,10,10.1,10.2,100,10.2, QVX ,1.5\r",
             "2024-01-04,,,,,,,QVX,-0.25", " Date ,x", "2024-01-04,,,,,,,QVX,-0.25"]
    rows = parse_return_lines(lines_df(spark, lines)).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [2, 3, 5]
    assert rows[0].symbol == "QVX" and rows[0].high == 10.5 and rows[0].volume == 100
    assert rows[0].pct_change == 1.5 and str(rows[0].date) == "2024-01-03"
    assert rows[1].high is None and rows[1].volume is None and rows[1].pct_change == -0.25


@pytest.mark.parametrize("bad", [
    "2024-01-03,1,1,1,1,1,1,QVX",            # eight fields
    "2024-01-03,1,1,1,1,1,1,QVX,1.5,9",      # ten fields
    "2024-13-03,1,1,1,1,1,1,QVX,1.5",        # no such month
    "2024-01-03,1,1,1,1,1.5,1,QVX,1.5",      # fractional volume
    "2024-01-03,1,1,1,1,1,1,,1.5",           # blank symbol
    "2024-01-03,1,1,1,1,1,1,QVX,",           # blank percent change
    "2024-01-03,1,1,1,1,1,1,QVX,NaN",        # NaN percent change
    "2024-01-03,1,1,1,1,1,1,QVX,inf",        # infinite percent change
    "2024-01-03,abc,1,1,1,1,1,QVX,1.5",      # price is not a number
    "",                                       # empty line
])
def test_malformed_line_fails_naming_it(spark, bad):
    df = parse_return_lines(lines_df(spark, [HEADER, "2024-01-02,1,1,1,1,1,1,QVX,0.5", bad], "returns/BAD.csv"))
    with pytest.raises(PySparkException, match="returns/BAD.csv:3"):
        df.collect()


def test_check_survives_pruning_and_filters(spark):
    df = parse_return_lines(lines_df(spark, [HEADER, "2024-01-03,1,1,1,1,1,1,QVX,x"]))
    with pytest.raises(PySparkException, match="malformed returns line"):
        df.select("date").collect()
    with pytest.raises(PySparkException, match="malformed returns line"):
        df.where(F.col("symbol") == "NOPE").select("symbol").collect()


def test_text_lines_are_numbered_per_file_across_splits(spark, scratch):
    folder = f"{scratch}/returns"
    import os
    os.makedirs(folder)
    sizes = {"A.csv": 5, "B.csv": 4000}
    for name, n in sizes.items():
        with open(f"{folder}/{name}", "w") as f:
            f.write("\n".join(f"{name}-{i + 1}" for i in range(n)) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_text_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == sum(sizes.values())
    assert all(r.line == f"{r.path.rsplit('/', 1)[1]}-{r.line_no}" for r in rows)


def test_write_then_read_round_trip(spark, scratch):
    lines = [HEADER, "2024-01-03,1.25,1,1,1,7,1,QVX,1.5", "2024-01-04,,,,,,,QVX,-0.000012345678901",
             "2024-01-04,,,,,,,QVX,-0.000012345678901", "2024-01-03,2,2,2,2,2,2,ZBT,3e-7"]
    rows = parse_return_lines(lines_df(spark, lines)).select(*RETURNS_COLUMNS)
    out = f"{scratch}/written"
    write_returns_csv(rows, out)
    back = read_returns_csv(spark, out).select(*RETURNS_COLUMNS)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)
    import glob
    assert sorted(p.rsplit("=", 1)[1] for p in glob.glob(f"{out}/symbol_key=*")) == ["QVX", "ZBT"]
    first = open(sorted(glob.glob(f"{out}/symbol_key=QVX/*.csv"))[0]).readline().strip()
    assert first == HEADER
    with pytest.raises(Exception):
        write_returns_csv(rows, out)


def test_written_files_keep_dates_in_order(spark, scratch):
    import glob
    import random

    days = [(f"2024-{m:02d}-{d:02d}", s) for m in range(1, 7) for d in range(1, 29) for s in ("QVX", "ZBT", "KWD")]
    random.Random(3).shuffle(days)
    lines = [f"{day},1,1,1,1,1,1,{symbol},0.5" for day, symbol in days]
    write_returns_csv(parse_return_lines(lines_df(spark, lines)).repartition(5), f"{scratch}/out")
    for path in glob.glob(f"{scratch}/out/symbol_key=*/*.csv"):
        header, *rows = open(path).read().splitlines()
        assert header == HEADER and [r.split(",")[0] for r in rows] == sorted(r.split(",")[0] for r in rows)


def test_malformed_line_fails_a_count(spark):
    with pytest.raises(PySparkException, match="malformed returns line"):
        parse_return_lines(lines_df(spark, [HEADER, "2024-01-03,1"])).count()


def test_faults_of_received_lines(spark):
    # Made-up damaged lines.
    cases = {"2024-01-03, 1 ,,,1,10,1,QVX,1.5": None, "": "fields", "2024-02-30,1,1,1,1,1,1,QVX,1": "date",
             "2024-01-03,nan,1,1,1,1,1,QVX,1": "high", "2024-01-03,1,1,1,1,1.5,x,QVX,1": "volume",
             "2024-01-03,1,1,1,1,1,x,,1": "adj_close", "2024-01-03,1,1,1,1,1,1, ,": "symbol", "2024-01-03,1,1,1,1,1,1,QVX,inf": "pct_change"}
    rows = classify_return_lines(lines_df(spark, [HEADER, *cases])).collect()
    assert {r.line: r.fault for r in rows} == cases
    assert all((r.symbol is None) == (r.fault is not None) for r in rows)
