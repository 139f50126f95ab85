"""Column functions on small hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt

D = dt.date

from pyspark.sql import functions as F

from hostalytics.functions.parse import author_profile, price_band, relative_days, spanish_number, split_list, time_of_day
from hostalytics.functions.text import alnum_key, normalize_text


def test_price_band_profile_and_dishes(spark):
    df = spark.createDataFrame([("30-40 €", "Local Guide · 171 reseñas · 745 fotos", "Croquetas, Arroz meloso , ,Flan"),
                                ("Más de 100 €", "23 contribuciones", None),
                                (None, "", "")], "p string, prof string, d string")
    r = df.select(price_band(F.col("p")).alias("b"), author_profile(F.col("prof")).alias("a"),
                  split_list(F.col("d")).alias("l")).collect()
    assert (r[0].b.price_min, r[0].b.price_max, r[0].b.price_mid) == (30.0, 40.0, 35.0)
    assert (r[1].b.price_min, r[1].b.price_max) == (100.0, 125.0)
    assert r[2].b.price_min is None
    assert (r[0].a.is_local_guide, r[0].a.author_n_reviews, r[0].a.author_n_photos) == (True, 171, 745)
    assert (r[1].a.is_local_guide, r[1].a.author_n_reviews) == (False, 23)
    assert r[0].l == ["Croquetas", "Arroz meloso", "Flan"]
    assert r[1].l == [] and r[2].l == []


def test_relative_dates(spark):
    df = spark.createDataFrame([("hace 3 semanas",), ("hace un mes",), ("hace 2 días",), ("hace un año",), ("ayer",)], "t string")
    assert [r[0] for r in df.select(relative_days(F.col("t"))).collect()] == [21, 30, 2, 365, None]


def test_normalisation(spark):
    df = spark.createDataFrame([("  Árbol  DE  Niño ",), (None,), ("Ça VA",), ("Phở Việt",)], "t string")
    assert [r[0] for r in df.select(normalize_text(F.col("t"))).collect()] == ["arbol de nino", "", "ca va", "pho viet"]
    df2 = spark.createDataFrame([("Café-Bar",), ("CAFE BAR",)], "t string")
    assert [r[0] for r in df2.select(alnum_key(F.col("t"))).collect()] == ["cafébar", "cafebar"]


def test_spanish_numbers_and_times(spark):
    df = spark.createDataFrame([("1.234,56", "21:30"), ("2,000", "9:05:07"), ("abc", None), ("12", "25:99")], "n string, t string")
    r = df.select(spanish_number(F.col("n")), time_of_day(F.col("t"))).collect()
    assert [x[0] for x in r] == [1234.56, 2.0, None, 12.0]
    assert [x[1] for x in r] == ["21:30:00", "09:05:07", "00:00:00", "00:00:00"]
    assert dt.date(2020, 1, 1)


def test_csv_scan_coercion_and_day_order(spark):
    import os
    import tempfile
    from pyspark.sql import types as T
    from hostalytics.sources.contracts import coerce_contract, infer_day_first, scan_csv
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # a made-up holiday file for the test, with a byte-order mark and odd cells
    with open(os.path.join(folder, "h.csv"), "w", encoding="utf-8") as fh:
        fh.write("﻿fecha;nombre;festivo;importe\n25/12/2024;Navidad;sí;1,5\n13/01/2025;Otro;no;x\n;Vacío;1;2\n")
    raw = scan_csv(spark, os.path.join(folder, "h.csv"), sep=";")
    assert raw.columns == ["fecha", "nombre", "festivo", "importe"]
    schema = T.StructType([T.StructField("fecha", T.DateType()), T.StructField("nombre", T.StringType()),
                           T.StructField("festivo", T.BooleanType()), T.StructField("importe", T.DoubleType()),
                           T.StructField("nivel", T.StringType())])
    rows = coerce_contract(raw, schema, required=["nombre"]).orderBy("nombre").collect()
    assert [(r.nombre, r.fecha, r.festivo, r.importe, r.nivel) for r in rows] == [
        ("Navidad", D(2024, 12, 25), True, 1.5, None), ("Otro", D(2025, 1, 13), False, None, None),
        ("Vacío", None, True, 2.0, None)]
    dates = spark.createDataFrame([("01/02/2024",), ("13/02/2024",), ("05/06/2024",)], "d string")
    got = [r[0] for r in dates.select(infer_day_first(dates, "d", hint=False)).collect()]
    assert got == [D(2024, 2, 1), D(2024, 2, 13), D(2024, 6, 5)]
