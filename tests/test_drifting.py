"""Folders whose files' layouts drifted: headers, columns, types, and files that cannot be used."""

import datetime

from pyspark.sql import functions as F

from pricewatch.plans import fuel
from pricewatch.sources import drifting

COLUMNS = ["station", "litres", "note"]
ALIASES = {"Estacion": "station", "Volumen": "litres"}


def write(folder, name, text, encoding="utf-8"):
    path = folder / name
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode(encoding))


def test_headers_drift(spark, tmp_path):
    # Made-up statement files.
    write(tmp_path, "a.csv", 'station;litres;note\nS1;1;"x;""y""\nz"\nS1;1; padded \n')
    write(tmp_path, "sub/b [1] + 50%.csv", "﻿ VOLUMEN ;extra;Estacion\r\n2;?;S2\r\n;;S3\r\n")
    write(tmp_path, "c.csv", 'Litres;LITRES;station;note\n3;9;S4;""\n')
    write(tmp_path, "d.csv", "station;note\nS5;lost\n")
    write(tmp_path, "e.csv", "\nS5;5\n")
    write(tmp_path, "empty.csv", "")
    write(tmp_path, "f.csv", "station;litres\n")
    write(tmp_path, "~$a.csv", "station;litres\nS6;6\n")
    rows, rejected = drifting.scan_drifting_text(spark, str(tmp_path), COLUMNS, ALIASES, optional=["note"])
    assert rows.columns == [*COLUMNS, "source_file"]
    assert sorted((tuple(r) for r in rows.collect()), key=str) == sorted([
        ("S1", "1", 'x;"y"\nz', "a.csv"), ("S1", "1", " padded ", "a.csv"), ("S2", "2", None, "b [1] + 50%.csv"),
        ("S3", None, None, "b [1] + 50%.csv"), ("S4", "3", None, "c.csv")], key=str)
    assert sorted(tuple(r) for r in rejected.collect()) == [("d.csv", ["litres"]), ("e.csv", ["station", "litres"])]


def test_purchases_of_statement_files(spark, tmp_path):
    head = "Proveedor;EdsSAP;CodProdu;MontoTrx;VolTrx;Rut;Fecha"
    write(tmp_path / "in", "a.csv", f"{head};Descuento\nA;S1;103;1000;10;76123456-7;2024-01-02;5\nA;S1;103;0;10;;2024-01-02;5\n")
    write(tmp_path / "in", "b.csv", f"{head}\nB;S2;PETROLEO DIESEL ;1.500;2,5;;2/1/2024\n")
    write(tmp_path / "in", "c.csv", "Proveedor;EdsSAP\nA;S1\n")
    out = fuel.load_statement_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    day = datetime.date(2024, 1, 2)
    assert sorted(tuple(r) for r in out.collect()) == [("a.csv", "A", "S1", "93", 10.0, 950.0, day, "76.123.456"),
                                                       ("b.csv", "B", "S2", "99", 2.5, 1500.0, day, None)]
    assert [r.source_file for r in spark.read.parquet(str(tmp_path / "out/rejected_files")).collect()] == ["c.csv"]


def test_ledgers_of_different_layouts(spark, tmp_path, capsys):
    types, folder = {"item": "long", "region": "string", "order_date": "date", "quantity": "double"}, str(tmp_path / "ledgers")
    days = {m: datetime.date(2024, m, 15) for m in (1, 2, 3)}

    def store(rows, schema, month):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/month=2024-0{month}-01")
    store([(1, days[1], 1.5)], "item int, order_date date, quantity double", 1)
    store([("2.5", "x", days[2], "R", 2)] * 2, "quantity string, remark string, order_date date, region string, item long", 2)
    store([(3, "R", days[3], 3.0), (4, "R", datetime.date(2024, 3, 31), 4.0)], "item long, region string, order_date date, quantity double", 3)
    write(tmp_path / "ledgers/month=2024-02-01", "damaged.parquet", "not a ledger")
    rows, unreadable = drifting.stack_ledgers(spark, folder, types)
    assert rows.columns == ["item", "order_date", "quantity"]
    assert sorted(tuple(r) for r in rows.collect()) == [(1, days[1], 1.5), (2, days[2], 2.5), (2, days[2], 2.5),
                                                        (3, days[3], 3.0), (4, datetime.date(2024, 3, 31), 4.0)]
    assert [r.source_file for r in unreadable.collect()] == ["damaged.parquet"]
    part, _ = drifting.stack_ledgers(spark, folder, types, start="2024-02-15", end="2024-03-15")
    assert sorted(r["item"] for r in part.collect()) == [2, 2, 3]
    assert drifting.stack_ledgers(spark, folder, types, end="2024-02-14")[0].count() == 1
    assert drifting.stack_ledgers(spark, folder, types, start="2024-03-16")[0].agg(F.sum("item")).first()[0] == 4
    part.explain("formatted")
    filters = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PartitionFilters")]
    assert filters and all("month" in line and ">= 2024-02-01" in line for line in filters)
