"""Rebuilt price history and manual gas sheets, on small hand-worked files."""

import datetime

from pricewatch.operators import gas, history

LOADED = datetime.date(2024, 6, 1)


def day(text):
    return datetime.date.fromisoformat(text)


def test_history_rebuilt_from_dumps_and_feed(spark):
    # Made-up dumps: padded station ids, an unlisted fuel, a price that is no number.
    untimed = spark.createDataFrame(
        [(" ST1 ", "2023-05-01", "93", "900"), ("st1", "2023-05-01", "93", "910"), ("st1", "2023-05-02", "glp", "500"),
         ("st1", "2023-05-03", "93", "n/a"), ("st2", "2023-05-01", "di", " 800 ")],
        "id string, fecha_actualizacion string, combustible string, precio string")
    timed = spark.createDataFrame(
        [("st1", "2023-04-30", "10:00:00", "93", "890"), ("st1", "2024-01-02", "10:00:00", "93", "950"),
         ("st3", "2022-01-01", "09:00:00", "95", "700")],
        "codigo string, fecha_actualizacion string, hora_actualizacion string, combustible string, precio string")
    feed = spark.createDataFrame(
        [("st1", "93", day("2024-01-02"), "10:00:00", 950.0, day("2024-06-02")),
         ("st1", "93", day("2024-06-02"), "08:00:00", 960.0, day("2024-06-02"))],
        "station_id string, fuel string, valid_from date, valid_time string, price double, load_date date")
    got = history.rebuild_history(untimed, timed, LOADED, feed=feed)
    rows = sorted((r.station_id, r.fuel, r.valid_from, r.valid_time, r.price, r.seen_on) for r in got.collect())
    assert rows == [("st1", "93", day("2023-05-01"), None, 910.0, LOADED),
                    ("st1", "93", day("2024-01-02"), "10:00:00", 950.0, LOADED),
                    ("st1", "93", day("2024-06-02"), "08:00:00", 960.0, day("2024-06-02")),
                    ("st2", "DI", day("2023-05-01"), None, 800.0, LOADED),
                    ("st3", "95", day("2022-01-01"), "09:00:00", 700.0, LOADED)]


def test_gas_sheets_with_error_cells(spark):
    # Made-up sheet cells.
    sheet = [("Gasandino", "15Kg", "Lago", "Region Central", "$21.500", "03-02-2024")] * 2 + [
        ("Gasandino", "2 kg", "Lago", "Region Central", "$4.000", "03-02-2024"),
        ("Australgas", "45 KG", "Lago", " Region Central", "#¡VALOR!", "3/2/2024")]
    df = spark.createDataFrame(sheet, "distributor string, size string, commune string, region string, price string, updated string")
    got = sorted((r.brand, r.model, r.price, r.valid_date) for r in gas.normalize_gas_sheets(df, {"price": "0"}).collect())
    assert got == [("AUSTRALGAS", "45 KG", 0, day("2024-02-03")), ("GASANDINO", "15 KG", 21500, day("2024-02-03"))]
