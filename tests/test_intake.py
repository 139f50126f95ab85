"""Received files: small workbooks, mappings and documents, made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hostalytics.operators import retrieval
from hostalytics.sources.tables import SCHEMAS

D = dt.date

#: Workbooks by name: the cells of each row.
BOOKS = {
    "ventas.xlsx": [
        ["x", " ARTÍCULOS  x Departamentos Venta"], ["Fecha inicial: 99/99/2023 01/05/2023", None, "fecha INICIAL 02/05/2023"], ["Fecha final: sin fecha"], [],
        ["10", None, "PAN", None, "1", None, "2"], ["Código", None, "Descripción", None, "Unidades", None, "Importe"], ["3.0", None, " VINOS ", None, None, None, None],
        ["10001.0", None, "Tinto", None, "2.5", None, "-3"], ["10002", None, "Blanco", None, "2", None, "12,50 €"], ["10003", None, " ", None, "2", None, "1"],
        ["4", None, "POSTRES", None, "x", None, ""], ["10004", None, "Flan", None, " 1 ", None, ".5", "extra"]],
    "tickets.xls": [
        ["Documentos con emisión de comprobante"], ["Fecha : 04/07/2023", "Turno: "], ["Turno: cena: dos "], [None, "Fecha", None, "Documento", None, "Total", None, "Comprobantes"],
        [None, "31/12/2023", None, " A-1 ", None, "5", None, "2.0"], [None, "2023-06-17 00:00:00", None, "a-1", None, "-5.5", None, "1"], [None, "2023-06-18", None, "B", None, "0", None, "1"],
        [None, "31/02/2023", None, "C", None, "5", None, "1"], [None, "01/02/2023", None, "C", None, "12,50 €", None, "1"], [None, "01/02/2023", None, "C", None, "5", None, "1.5"], [None, None, None, None, None, "99", None, None]],
    "propinas.xls": [["Resumen propinas"], ["T-1", None, "10", None, "1", None, "12"], ["T-1", None, "10", None, "1", None, "12"], ["TOTAL página", None, "20", None, "2", None, "24"], ["T-2", None, "10", None, None, None, "1"]],
    "reservas.xlsx": [["Hora", "FECHA", "Estado", "Turno", "Personas", "Fecha añadida", "Hora añadida", "Fecha"], ["21:30", "01/02/2024", "No show", "Cena", "4.0", "2024-01-31", "9:05", "x"], [" ", None], ["25:00:00", "01/02/2024", None, None, "2.5"]],
    "articulos.xlsx": [["Artículo", "Descripción", "Descripción abreviada", "Cod. Departamento Venta"], ["1.0", " Pan ", "P", "3"], ["1", "Pan nuevo", None, "4"], ["2", "Flan", " ", "9"], ["x", "sin código"]],
    "departamentos.xlsx": [["Código", "Descripción", "Descripción Abreviada"], ["4", "VARIOS", "V"], ["3", "PANES", None]],
    "carta.xlsx": [[None, "ARTICULO", "descripción"], [None, "2", "Flan casero"], [None, "7", "Agua"]],
    "notas.xlsx": [["Reunión"], ["pedir pan", None]],
    "vacio.xlsx": [[None, " "]],
    "~$carta.xlsx": [["Artículo", "Descripción"], ["1", "Pan"]],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("received"))
    rows = [(5, name, i + 1, cells) for name, book in BOOKS.items() for i, cells in enumerate(book)]
    spark.createDataFrame(rows, SCHEMAS["sheet_rows"]).repartition(3).write.parquet(f"{path}/sheet_rows.parquet")
    return path


def values(df, *columns):
    return [tuple(r) for r in df.orderBy("source_file", "row_no").select(*columns).collect()]


EXPORTS = {
    "a.xlsx": [["title"], ["Fecha", "Nº", "Total", "Pago", None, "Pago"], ["05/01/2024", " 1", "3.5", "efectivo", "z", "w"], ["05/13/2024", "2", "x"], ["2024-02-01", None, "1", None]],
    "b.xlsx": [["día", "id"], ["01/02/2024", "7"]],
}
PROPOSED = [
    ("m1", 1, "a.xlsx", "tickets", 1, True, 0.9, True, [("Fecha", "date"), ("Nº", "document_id"), ("Total", "document_total"), ("Pago", None)]),
    ("m2", 1, "a.xlsx", "tickets", 2, True, 0.99, False, [("Fecha", "date")]),
    ("m3", 1, "b.xlsx", "tickets", 1, False, 0.8, None, [("día", "date"), ("id", "document_id"), (None, "receipt_count")]),
    ("m4", 1, "b.xlsx", "tickets", 1, True, 0.9, None, [("DÍA ", "date")]),
    ("m5", 1, "b.xlsx", None, 1, True, 0.9, True, [("id", "date")]),
    ("m6", 1, "c.xlsx", "tickets", 4, True, 0.9, None, [("x", "date"), ("x", "document_id"), ("y", None)]),
    ("m7", 1, "b.xlsx", "tickets", 1, True, 0.7, None, None),
]


def test_documents_are_cut_at_their_headings(spark):
    documents = {
        "1/carta.md": ["# Carta ", "intro", "", "## Postres", " ", "- Flan", "### Nota", "", "## Vacío", "", "## Vinos", "- Tinto"],
        "1/sin.md": ["sin título", "## ", "texto"], "1/solo.md": ["## Primera", " "], "1/nada.md": ["# Nada", "## Uno", "## Dos"]}
    lines = spark.createDataFrame([(name, 1, i, line) for name, own in documents.items() for i, line in enumerate(own)], "document_name string, venue_id long, row_no int, line string")
    got = [tuple(r) for r in retrieval.document_chunks(lines).orderBy("document_name", "chunk_no").collect()]
    assert got == [
        ("1/carta.md", 1, 1, None, "# Carta\nintro"), ("1/carta.md", 2, 1, "Postres", "# Carta\n## Postres\n- Flan\n### Nota"), ("1/carta.md", 3, 1, "Vinos", "# Carta\n## Vinos\n- Tinto"),
        ("1/nada.md", 1, 1, None, "# Nada\n## Uno\n## Dos"), ("1/sin.md", 1, 1, "", "# sin\n## \ntexto"), ("1/solo.md", 1, 1, None, "## Primera\n ")]
