"""Hand-worked cases of the text rules, casts, normalisation, arithmetic and grammar."""

import pytest
from pyspark.sql import functions as F

from tasadora.functions import numbers, normalize
from tasadora.operators import history, messages

RAW_COLS = ["id", "file_name", "created_on", "l2", "l3", "rooms", "bedrooms", "bathrooms",
            "surface_total", "surface_covered", "price", "currency", "title", "description",
            "property_type", "operation_type"]


def raw_rows(spark, rows):
    """Raw history rows (made up for the test); unspecified columns are NULL."""
    full = [{c: r.get(c) for c in RAW_COLS} for r in rows]
    for i, r in enumerate(full):
        r["id"] = r["id"] or str(i)
        r["file_name"] = r["file_name"] or "f.csv"
    schema = ", ".join(f"{c} string" for c in RAW_COLS)
    return spark.createDataFrame([tuple(r[c] for c in RAW_COLS) for r in full], schema)


def by_id(df, col):
    return {r["id"]: r[col] for r in df.collect()}


@pytest.mark.parametrize("title,description,expected,repaired", [
    ("Depto 55 m2", None, 55, 55),
    ("a 200 metros", None, 200, 200),
    ("45,5 m2", None, 5, 5),
    ("Superficie total: 80 m2", None, None, 80),
    ("Sup. total: 80", "60 m2", 60, 80),
    ("MONOAMBIENTE 40 M²", None, 40, 40),
])
def test_surface_rule(spark, title, description, expected, repaired):
    raw = raw_rows(spark, [{"id": "a", "title": title, "description": description}])
    assert by_id(history.impute_surface(raw), "surface_total")["a"] == expected
    assert by_id(history.impute_surface(raw, repaired=True), "surface_total")["a"] == repaired


@pytest.mark.parametrize("text,expected,repaired", [
    ("2 baños", 2, 2), ("Baños: 2", None, 2), ("baño completo", None, 1),
    ("2 baños completos", 2, 2)])
def test_bathroom_rule(spark, text, expected, repaired):
    raw = raw_rows(spark, [{"id": "a", "title": text}])
    assert by_id(history.impute_bathrooms(raw), "bathrooms")["a"] == expected
    assert by_id(history.impute_bathrooms(raw, repaired=True), "bathrooms")["a"] == repaired


@pytest.mark.parametrize("text,expected,repaired", [
    ("3 ambientes", 3, 3), ("3amb", None, None), ("monoblock, 3 amb", 1, 1),
    ("Ambientes: 4", None, 4)])
def test_rooms_rule(spark, text, expected, repaired):
    raw = raw_rows(spark, [{"id": "a", "title": text}])
    assert by_id(history.impute_rooms(raw), "rooms")["a"] == expected
    assert by_id(history.impute_rooms(raw, repaired=True), "rooms")["a"] == repaired


def test_bedrooms_prefer_rooms_over_text(spark):
    raw = raw_rows(spark, [
        {"id": "one_room", "rooms": "1"},
        {"id": "four_rooms", "rooms": "4", "title": "2 dormitorios"},
        {"id": "no_rooms", "title": "2 dormitorios"},
        {"id": "labelled", "title": "dormitorios: 2"},
        {"id": "decimal", "rooms": "3.0"},
    ])
    got = by_id(history.impute_bedrooms(raw), "bedrooms")
    assert got == {"one_room": 1, "four_rooms": 3, "no_rooms": 2, "labelled": None, "decimal": 2}
    assert by_id(history.impute_bedrooms(raw, repaired=True), "bedrooms")["labelled"] == 2


def test_stored_value_is_kept_and_unreadable_is_not_filled(spark):
    raw = raw_rows(spark, [{"id": "kept", "rooms": "2", "title": "5 amb"},
                           {"id": "bad", "rooms": "consultar", "title": "5 amb"}])
    assert by_id(history.impute_rooms(raw), "rooms") == {"kept": 2, "bad": None}


@pytest.mark.parametrize("text,expected", [
    ("99.9", 99), ("3.0", 3), ("abc", None), ("", None), ("1e20", None), ("-2.7", -2),
    ("2147483647", 2147483647), ("2147483648", None)])
def test_decimal_cast(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(numbers.decimal_to_int(F.col("t"))).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("$ 1.250", 1250), ("45,5 m²", 455), ("50 m2", 502), ("Monoambiente", 0), (None, 0),
    ("99999999999", 0)])
def test_digits(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(numbers.digits_to_int(F.col("t"))).first()[0] == expected


def test_codes(spark):
    df = spark.createDataFrame([("u$s",), ("dólares",), ("US$",), ("EUR",), (None,), ("usd",)],
                               "t string")
    assert [r[0] for r in df.select(normalize.currency_code(F.col("t"))).collect()] == \
        ["USD", "USD", "ARS", "ARS", "ARS", "USD"]
    ops = spark.createDataFrame([("Venta",), ("SALE",), ("Alquiler temporal",), (None,)], "t string")
    assert [r[0] for r in ops.select(normalize.operation_code(F.col("t"))).collect()] == \
        ["SALE", "SALE", "RENT", "RENT"]
    types = spark.createDataFrame([("casa",), ("Ph",), ("Casa ",), (None,)], "t string")
    assert [r[0] for r in types.select(normalize.property_type_code(F.col("t"))).collect()] == \
        ["CASA", "PH", "DEPARTAMENTO", "DEPARTAMENTO"]


def test_clean_history_scope_and_completeness(spark):
    base = {"created_on": "2020-05-01", "l2": "Capital Federal", "l3": "Norte", "rooms": "2",
            "bedrooms": "1", "bathrooms": "1", "surface_total": "50", "surface_covered": "45",
            "price": "100000", "currency": "USD", "property_type": "Departamento",
            "operation_type": "Venta"}
    raw = raw_rows(spark, [
        dict(base, id="ok"),
        dict(base, id="no_covered", surface_covered=None),
        dict(base, id="lower_city", l2="capital federal"),
        dict(base, id="bad_date", created_on="05/03/2020"),
        dict(base, id="dup"), dict(base, id="dup"),
        dict(base, id="filled", surface_total=None, title="Depto 55 m2"),
    ])
    out = history.clean_history(raw.withColumn("keep_id", F.col("id")), keep=["keep_id"])
    ids = sorted(r["keep_id"] for r in out.collect())
    assert ids == ["dup", "dup", "filled", "ok"]


@pytest.mark.parametrize("text,command,args", [
    ("/buscar ubicacion=Villa Crespo, operacion=venta", "buscar",
     {"ubicacion": "Villa Crespo", "operacion": "venta"}),
    ("/buscar ubicacion=Núñez", "default", {}),
    ("hola", "default", {}),
    ("/ayuda", "ayuda", {}),
    ("/ayuda ", "default", {}),
    ("/tasar a=1 b=2", "tasar", {}),
    ("/tasar a=1, a=2", "tasar", {"a": "2"}),
    ("/tasar superficie=50.5", "default", {}),
    ("/buscar operacion=venta,,precio=", "buscar", {"operacion": "venta"}),
])
def test_message_grammar(spark, text, command, args):
    df = spark.createDataFrame([(1, text)], "request_id bigint, text string")
    row = messages.messages_to_requests(df).first()
    assert (row.command, dict(row.args)) == (command, args)


def test_request_binding(spark):
    df = spark.createDataFrame([
        (1, "/buscar ubicacion=Norte, ambientes=3"),
        (2, "/buscar operacion=Venta, moneda=usd, tipo=casa"),
        (3, "/tasar ubicacion=Norte, cochera=1"),
        (4, "/tasar ubicacion=Norte, superficie=abc"),
        (5, "/tasar ubicacion=Norte, tipo=departamento, superficie=50"),
    ], "request_id bigint, text string")
    bound = {r.request_id: r for r in
             messages.bind_request_args(messages.messages_to_requests(df)).collect()}
    assert bound[1].status == "invalid"
    assert (bound[2].status, bound[2].currency, bound[2].property_type) == ("ok", "USD", "CASA")
    assert bound[3].status == "invalid" and bound[4].status == "invalid"
    assert (bound[5].status, bound[5].property_type, bound[5].surface_total) == \
        ("ok", "departamento", 50)


def test_truncation_keeps_null(spark):
    df = spark.createDataFrame([(None,), (2.9,), (-2.9,), (1e12,)], "x double")
    assert [r[0] for r in df.select(numbers.truncate_to_int(F.col("x"))).collect()] == \
        [None, 2, -2, 2147483647]
