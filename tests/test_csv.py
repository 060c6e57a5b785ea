"""CSV scan, typing and sink on a file the test writes with every edge case."""

import os

from pyspark.sql import functions as F

from scrubline.sources import csv as csv_source

TOKENS = list(csv_source.MISSING_TOKENS)


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def _edge_file(folder):
    # Made-up records for the test: every missing token, quoting case and odd code.
    header = "id,txt,flag,code,day,empty,status,amount,yes\n"
    lines = [header]
    for i, tok in enumerate(TOKENS):
        lines.append(f"{i},{tok},Y,5F,2020-01-0{i % 9 + 1},,{i % 6},{tok},true\n")
    n = len(TOKENS)
    lines.append(f'{n},"a, quoted comma",N,1d,2020-02-01,,0,1.5,false\n')
    lines.append(f'{n + 1},"he said ""hi""",Y,XX,2020-02-02,,1,-2e3,TRUE\n')
    lines.append(f"{n + 2},  padded  ,N,7,2020-02-03,,2,.5,False\n")
    lines.append("\n")
    lines.append(f'{n + 3},"line one\nline two",Y,8,2020-02-04,,3,+4,true\n')
    lines.append(f"{n + 4},XNA,N,9,2020-02-05,,4,7.,True\n")
    lines.append(f"{n + 5}, NA ,Y,10,2020-02-06,,5,,false\n")
    path = os.path.join(folder, "edge.csv")
    _write(path, "".join(lines))
    return path, n


def test_missing_tokens_and_exact_text(spark, scratch):
    path, n = _edge_file(scratch)
    df = csv_source.read_csv_text(spark, path)
    rows = {int(r["id"]): r for r in df.collect()}
    assert len(rows) == n + 6
    for i in range(n):
        assert rows[i]["txt"] is None and rows[i]["amount"] is None
    assert rows[n]["txt"] == "a, quoted comma"
    assert rows[n + 1]["txt"] == 'he said "hi"'
    assert rows[n + 2]["txt"] == "  padded  "
    assert rows[n + 3]["txt"] == "line one\nline two"
    assert rows[n + 4]["txt"] == "XNA"
    assert rows[n + 5]["txt"] == " NA "
    assert [rows[i]["_row_order"] for i in sorted(rows)] == list(range(1, n + 7))


def test_inferred_types(spark, scratch):
    path, _n = _edge_file(scratch)
    text = csv_source.read_csv_text(spark, path, row_order=None)
    types = {r["column_name"]: r["inferred_type"] for r in csv_source.infer_types(text).collect()}
    assert types == {
        "id": "bigint",
        "txt": "string",
        "flag": "string",
        "code": "string",
        "day": "string",
        "empty": "double",
        "status": "bigint",
        "amount": "double",
        "yes": "boolean",
    }
    typed = csv_source.read_csv(spark, path)
    assert dict(typed.dtypes)["amount"] == "double" and dict(typed.dtypes)["yes"] == "boolean"


def test_header_only_file(spark, scratch):
    path = os.path.join(scratch, "empty.csv")
    _write(path, "a,b\n")
    text = csv_source.read_csv_text(spark, path, row_order=None)
    assert text.count() == 0
    types = {r["column_name"]: r["inferred_type"] for r in csv_source.infer_types(text).collect()}
    assert types == {"a": "string", "b": "string"}


def test_row_order_across_splits(spark, scratch):
    path = os.path.join(scratch, "big.csv")
    _write(path, "k,v\n" + "".join(f"{i % 50},{i}\n" for i in range(40_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        df = csv_source.read_csv_text(spark, path, multi_line=False)
        assert df.rdd.getNumPartitions() > 4
        bad = df.filter(F.col("_row_order") != F.col("v").cast("long") + 1).count()
        assert bad == 0 and df.count() == 40_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_sink_roundtrip_keeps_values(spark, scratch):
    df = spark.createDataFrame(
        [(1, " a ", "x,y", 'q"q', None, 1.25), (2, "l1\nl2", "ü ß", "plain", "z", None)],
        "id bigint, a string, b string, c string, d string, e double",
    )
    out = os.path.join(scratch, "out_csv")
    csv_source.write_csv(df, out)
    back = csv_source.read_csv(spark, out, schema=df.schema, row_order=None)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    csv_source.write_csv(df.limit(1), out)
    assert csv_source.read_csv(spark, out, schema=df.schema, row_order=None).count() == 1


def test_files_with_one_header_are_read_together(spark, scratch):
    texts = {1: "a,b\n1,x\n2,NA\n", 2: "\na,b\n3,\"l1\nl2\"\n", 3: "a,b\n", 4: "b,a\n4,5\n", 5: '"a\nc",b\n6,7\n'}
    files = {}
    for number, text in texts.items():
        files[number] = os.path.join(scratch, f"file {number}.csv")
        _write(files[number], text)
    read = csv_source.read_csv_files(spark, files)
    assert [ids for ids, _ in read] == [[1, 2, 3], [4], [5]]
    together = read[0][1].select("_file_id", "_row_order", "a", "b").collect()
    assert sorted(map(tuple, together)) == [(1, 1, "1", "x"), (1, 2, "2", None), (2, 1, "3", "l1\nl2")]
    types = csv_source.infer_types(read[0][1], ["a", "b"], [1, 2, 3]).collect()
    assert sorted(map(tuple, types)) == [
        (1, "a", "bigint", 0), (1, "b", "string", 1), (2, "a", "bigint", 0), (2, "b", "string", 0), (3, "a", "string", 0), (3, "b", "string", 0)
    ]
    assert read[2][1].columns[0] == "a\nc"
