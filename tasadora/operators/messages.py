"""Chat requests: stored updates to parsed commands, typed requests and answer texts.

A message such as ``/buscar ubicacion=Villa Aurora, operacion=venta`` names
a command and comma-separated ``key=value`` arguments.  Parsing, binding and
answering are column expressions over a table of updates, so a day of
messages is one Spark job, and a stream of them is the same function applied
per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_text import is_json
from ..functions.normalize import capitalized
from ..schemas import CHAT_UPDATE
from . import search, valuation

# The whole text must match; \w is ASCII letters, digits and underscore.
COMMAND_PATTERN = r"^/(\w+)(\s+\w+=\w[\w\s,*+=]*)?\z"
SEARCH_KEYS = ["operacion", "ubicacion", "ambientes", "precio", "moneda", "tipo"]
VALUATION_KEYS = ["ubicacion", "ambientes", "tipo", "superficie"]

NO_RESULTS = "No se encontraron propiedades con los parámetros especificados."
RESULTS_HEADING = "Resultados de la búsqueda:"
NO_COMPARABLES = ("No se pudo estimar el valor de tu propiedad ya que no se encontraron "
                  "propiedades similares.")

# Default help and greeting texts of the chat service (job parameters).
GREETING = "Bienvenido. Puedo buscar avisos y calcular cuánto vale una vivienda. Con /ayuda te cuento cómo pedirlo."

HELP = ("Para ver avisos: /buscar operacion=alquiler, ubicacion=Villa Aurora, ambientes=2. "
        "También podés filtrar por precio, moneda y tipo.\n"
        "Para saber cuánto vale una vivienda: /tasar ubicacion=Villa Aurora, superficie=65. "
        "Si agregás ambientes y tipo, la comparación es más fina.")


def valid_deliveries(updates: DataFrame) -> DataFrame:
    """The updates that carry a chat id and a text, with both and the message date; redeliveries stay."""
    msg = F.from_json("body", CHAT_UPDATE)["message"]
    return (updates.where(is_json(F.col("body")))
            .select("request_id", "received_at", "body",
                    msg["chat"]["id"].alias("chat_id"), msg["text"].alias("text"),
                    msg["date"].alias("date"))
            .where(F.col("chat_id").isNotNull() & F.col("text").isNotNull()))


def extract_messages(updates: DataFrame) -> DataFrame:
    """One row per request_id with a chat id and a text: request_id, chat_id, text.

    Invalid JSON, other update kinds and messages without text are left out;
    of redelivered updates the earliest received one is kept.
    """
    first = F.min_by(F.struct("chat_id", "text", "date", "received_at"),
                     F.struct("received_at", "body"))
    return (valid_deliveries(updates).groupBy("request_id").agg(first.alias("m"))
            .select("request_id", "m.chat_id", "m.text", "m.date", "m.received_at"))


def _trimmed(piece: Column) -> Column:
    """Strip leading and trailing control characters and spaces."""
    return F.regexp_replace(piece, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def command_of(text: Column) -> Column:
    return F.when(text.rlike(COMMAND_PATTERN), F.regexp_extract(text, COMMAND_PATTERN, 1)) \
        .otherwise(F.lit("default"))


def args_of(text: Column) -> Column:
    """The argument map: comma pieces that split on '=' into exactly two parts; the last key wins."""
    arg_text = F.when(text.rlike(COMMAND_PATTERN), F.regexp_extract(text, COMMAND_PATTERN, 2))
    pieces = F.split(F.coalesce(arg_text, F.lit("")), ",")
    parts = F.transform(pieces, lambda p: F.split(F.regexp_replace(_trimmed(p), "=+$", ""), "="))
    pairs = F.transform(F.filter(parts, lambda p: F.size(p) == 2),
                        lambda p: F.struct(p[0].alias("key"), p[1].alias("value")))
    last = F.filter(pairs, lambda e, i: ~F.exists(
        F.slice(pairs, i + 2, F.greatest(F.size(pairs) - i - 1, F.lit(0))),
        lambda x: x["key"] == e["key"]))
    return F.map_from_entries(last)


def messages_to_requests(messages: DataFrame) -> DataFrame:
    """request_id, the command (or 'default') and the argument map of each message."""
    return messages.select("request_id", command_of(F.col("text")).alias("command"),
                           args_of(F.col("text")).alias("args"))


def _int_arg(value: Column) -> Column:
    """An integer argument, NULL when absent or not an integer."""
    return F.when(value.rlike(r"^[+-]?[0-9]+$"), value.try_cast("int"))


def _bad_int(value: Column) -> Column:
    return value.isNotNull() & _int_arg(value).isNull()


def bind_request_args(requests: DataFrame) -> DataFrame:
    """Typed rows of 'buscar' and 'tasar' requests with status 'ok' or 'invalid'."""
    a = F.col("args")
    is_search = F.col("command") == "buscar"
    unknown = F.size(F.array_except(F.map_keys(a), F.array(*[F.lit(k) for k in VALUATION_KEYS])))
    invalid_search = a["operacion"].isNull() | _bad_int(a["ambientes"]) | _bad_int(a["precio"])
    invalid_valuation = (a["ubicacion"].isNull() | (unknown > 0) | _bad_int(a["ambientes"])
                         | _bad_int(a["superficie"]))
    status = F.when(F.when(is_search, invalid_search).otherwise(invalid_valuation),
                    F.lit("invalid")).otherwise(F.lit("ok"))
    return (requests.where(F.col("command").isin("buscar", "tasar"))
            .select("request_id", "command", status.alias("status"),
                    F.when(is_search, a["operacion"]).alias("operation"),
                    a["ubicacion"].alias("neighborhood"),
                    _int_arg(a["ambientes"]).alias("rooms"),
                    F.when(is_search, _int_arg(a["precio"])).alias("price"),
                    F.when(is_search, F.upper(a["moneda"])).alias("currency"),
                    F.when(is_search, F.upper(a["tipo"])).otherwise(a["tipo"]).alias("property_type"),
                    F.when(~is_search, _int_arg(a["superficie"])).alias("surface_total")))


def result_line(operation_word: Column) -> Column:
    """One Markdown link line of a search answer."""
    return F.format_string("- [%s en %s en %s de %s ambientes: %s %s](%s)",
                           capitalized(F.col("property_type")), F.lower(operation_word),
                           F.col("neighborhood"), F.col("rooms").cast("string"),
                           F.format_number(F.col("price"), 0), F.col("currency"), F.col("url"))


def render_search_answers(bound: DataFrame, listings: DataFrame,
                          limit: int = search.TOP_N) -> DataFrame:
    """request_id and answer text of every valid search request."""
    reqs = bound.where((F.col("command") == "buscar") & (F.col("status") == "ok")).select(
        "request_id", "operation", "neighborhood", "rooms", "price", "currency", "property_type")
    top = search.search_top_n(reqs, listings, limit)
    lines = (top.join(reqs.select("request_id", F.col("operation").alias("word")), "request_id")
             .withColumn("line", result_line(F.col("word")))
             .groupBy("request_id")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "line"))).alias("lines")))
    text = F.when(F.col("lines").isNull(), F.lit(NO_RESULTS)).otherwise(F.concat(
        F.lit(RESULTS_HEADING + "\n\n"),
        F.array_join(F.transform("lines", lambda x: x["line"]), "\n")))
    return reqs.select("request_id").join(lines, "request_id", "left").select(
        "request_id", text.alias("text"))


def render_estimate_answers(bound: DataFrame, history: DataFrame, rate: Column) -> DataFrame:
    """request_id and answer sentence of every valid valuation request with a usable rate."""
    reqs = bound.where((F.col("command") == "tasar") & (F.col("status") == "ok")).select(
        "request_id", "neighborhood", "rooms", "property_type", "surface_total")
    valued = valuation.batch_valuation(reqs, history, rate)
    sentence = F.format_string("El valor estimado de tu propiedad es %s ARS (%s USD)",
                               F.format_number(F.col("ars"), 0), F.format_number(F.col("usd"), 0))
    text = F.when(F.col("status") == "ok", sentence).otherwise(F.lit(NO_COMPARABLES))
    return valued.where(F.col("status").isin("ok", "none")).select("request_id", text.alias("text"))


def answer_messages(updates: DataFrame, listings: DataFrame, history: DataFrame, rate: Column,
                    help_text: str = HELP, greeting: str = GREETING) -> DataFrame:
    """One answer per answered request: request_id, chat_id, command, text.

    'buscar' gets search results, 'tasar' a valuation, 'ayuda' the help text
    and anything else the greeting; requests with invalid arguments, and
    valuations without a usable rate, get no answer.
    """
    from ..session import ensure_checkpoint_dir
    ensure_checkpoint_dir(updates.sparkSession)
    # Parsed once and kept in the shared folder: every later step (shape
    # discovery, search, valuation, routing) reads these rows, not the raw JSON.
    parsed = extract_messages(updates).select(
        "request_id", "chat_id", command_of(F.col("text")).alias("command"),
        args_of(F.col("text")).alias("args")).checkpoint()
    requests = parsed.select("request_id", "command", "args")
    bound = bind_request_args(requests)
    searches = render_search_answers(bound, listings)
    estimates = render_estimate_answers(bound, history, rate)
    fixed = requests.where(~F.col("command").isin("buscar", "tasar")).select(
        "request_id", F.when(F.col("command") == "ayuda", F.lit(help_text))
        .otherwise(F.lit(greeting)).alias("text"))
    texts = searches.unionByName(estimates).unionByName(fixed)
    return (texts.join(parsed.select("request_id", "chat_id", "command"), "request_id")
            .select("request_id", "chat_id", "command", "text"))


# Reference SQL (DuckDB dialect) for the tests: earliest valid delivery per request id.
EXTRACT_MESSAGES_SQL = """
WITH m AS (
  SELECT request_id, received_at, body,
         json_extract_string(body, '$.message.chat.id') AS chat_id,
         json_extract_string(body, '$.message.text') AS text
  FROM updates WHERE json_valid(body))
SELECT request_id, arg_min(chat_id, (received_at, body)) AS chat_id,
       arg_min(text, (received_at, body)) AS text
FROM m WHERE chat_id IS NOT NULL AND text IS NOT NULL
GROUP BY request_id
"""
