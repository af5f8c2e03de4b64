"""Queries without SQL twins, checked against plain-Python recomputation over the stored tables."""

import json
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tasadora import jobs

GRAMMAR = re.compile(r"/(\w+)(\s+\w+=\w[\w\s,*+=]*)?", re.ASCII)


def parse_text(text):
    m = GRAMMAR.fullmatch(text)
    if not m:
        return "default", {}
    args = {}
    if m.group(2):
        for piece in m.group(2).split(","):
            parts = piece.strip("".join(chr(c) for c in range(33))).split("=")
            while parts and parts[-1] == "":
                parts.pop()
            if len(parts) == 2:
                args[parts[0]] = parts[1]
    return m.group(1), args


def stored_messages(sf_dir):
    rows = pq.read_table(f"{sf_dir}/updates.parquet").to_pylist()
    first = {}
    for r in sorted(rows, key=lambda r: (r["received_at"], r["body"])):
        try:
            msg = json.loads(r["body"])["message"]
            chat, text = msg["chat"]["id"], msg["text"]
        except (ValueError, KeyError, TypeError):
            continue
        if chat is None or text is None:
            continue
        first.setdefault(r["request_id"], (str(chat), text))
    return first


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    from .conftest import data_root
    return f"{data_root()}/{request.param}"


def test_messages_match_python(spark, folder):
    sf001 = folder
    expected = stored_messages(sf001)
    got = {r.request_id: (r.chat_id, r.text) for r in jobs.extract_messages(spark, sf001).collect()}
    assert got == expected
    parsed = {r.request_id: (r.command, dict(r.args))
              for r in jobs.messages_to_requests(spark, sf001).collect()}
    assert parsed == {rid: parse_text(text) for rid, (_, text) in expected.items()}


def test_price_quartiles_are_group_values_within_rank_tolerance(spark, sf001):
    groups = defaultdict(list)
    for r in pq.read_table(f"{sf001}/history.parquet").to_pylist():
        if r["operation_type"] == "Venta":
            groups[(r["neighborhood"], r["currency"])].append(r["price"])
    got = {(r.neighborhood, r.currency): r for r in jobs.price_quantiles_approx(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, prices in groups.items():
        prices.sort()
        n = len(prices)
        row = got[key]
        assert row.n == n
        for q, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            tol = max(1, int(0.01 * n))
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= tol + 1


def test_zonaprop_listings_match_python(spark, folder):
    sf001 = folder
    start, end = '{"listPostings":', ',"listCondominium"'
    expected = {}
    for page in pq.read_table(f"{sf001}/raw_pages.parquet").to_pylist():
        if page["page"] != 0 or page["kind"] != "results" or page["body"] is None:
            continue
        body = page["body"]
        i = body.find(start)
        j = body.find(end, i + len(start)) if i >= 0 else -1
        if i < 0 or j < 0:
            continue
        try:
            postings = json.loads(body[i + len(start):j])
        except ValueError:
            continue
        host = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", page["url"]).group(0)
        rows, ok = {}, True
        for pos, p in enumerate(postings):
            want = "SALE" if page["operation"] == "SALE" else "RENT"
            entries = [e for e in p.get("priceOperationTypes") or []
                       if (("SALE" if (e.get("operationType") or {}).get("name", "").lower()
                            in ("venta", "sale") else "RENT") == want)]
            if not p.get("url") or any(not e.get("prices") for e in entries):
                ok = False
                break
            price = int(entries[-1]["prices"][0].get("amount") or 0) if entries else 0
            rows[(page["seq"], pos)] = (host + p["url"], price)
        if ok:
            expected.update(rows)
    got = {(r.seq, r.pos): (r.url, r.price) for r in jobs.zonaprop_listings(spark, sf001).collect()}
    assert got == expected


def digits_int(text):
    d = re.sub(r"[^0-9]", "", text or "")
    return int(d) if d and int(d) <= 2147483647 else 0


def test_meli_listings_match_python(spark, folder):
    expected = {}
    for page in pq.read_table(f"{folder}/raw_pages.parquet").to_pylist():
        if page["page"] != 2 or page["kind"] != "items" or page["body"] is None:
            continue
        try:
            elements = json.loads(page["body"])
        except ValueError:
            continue
        if not isinstance(elements, list):
            continue
        rows, ok = {}, True
        for pos, e in enumerate(elements):
            if not isinstance(e, dict) or e.get("code") != 200:
                continue
            item = e.get("body") or {}
            attrs = item.get("attributes")
            if (not isinstance(item.get("permalink"), str)
                    or not isinstance(item.get("price"), (int, float))
                    or not isinstance(item.get("currency_id"), str)
                    or not isinstance(attrs, list)
                    or any(a.get("id") is None for a in attrs)):
                ok = False
                break
            values = {a["id"]: a.get("value_name") for a in attrs}
            rows[(page["seq"], pos)] = (item["permalink"], int(item["price"]),
                                        digits_int(values.get("ROOMS")),
                                        digits_int(values.get("MAINTENANCE_FEE")))
        if ok:
            expected.update(rows)
    got = {(r.seq, r.pos): (r.url, r.price, r.rooms, r.expenses)
           for r in jobs.meli_listings(spark, folder).collect()}
    assert got == expected


def test_bound_requests_match_python(spark, folder):
    def as_int(v):
        return int(v) if v is not None and re.fullmatch(r"[+-]?[0-9]+", v) and \
            -2**31 <= int(v) < 2**31 else None

    def bad(v):
        return v is not None and as_int(v) is None

    expected = {}
    for rid, (_, text) in stored_messages(folder).items():
        command, a = parse_text(text)
        if command == "buscar":
            invalid = a.get("operacion") is None or bad(a.get("ambientes")) or bad(a.get("precio"))
            expected[rid] = ("invalid" if invalid else "ok", a.get("operacion"), a.get("ubicacion"),
                             as_int(a.get("ambientes")), as_int(a.get("precio")),
                             a["moneda"].upper() if "moneda" in a else None,
                             a["tipo"].upper() if "tipo" in a else None, None)
        elif command == "tasar":
            unknown = set(a) - {"ubicacion", "ambientes", "tipo", "superficie"}
            invalid = (a.get("ubicacion") is None or bool(unknown) or bad(a.get("ambientes"))
                       or bad(a.get("superficie")))
            expected[rid] = ("invalid" if invalid else "ok", None, a.get("ubicacion"),
                             as_int(a.get("ambientes")), None, None, a.get("tipo"),
                             as_int(a.get("superficie")))
    got = {r.request_id: (r.status, r.operation, r.neighborhood, r.rooms, r.price, r.currency,
                          r.property_type, r.surface_total)
           for r in jobs.bind_request_args(spark, folder).collect()}
    assert got == expected


def test_search_answer_texts_match_python(spark, sf001):
    from tasadora.operators import messages, search
    bound = jobs.bind_request_args(spark, sf001)
    reqs = bound.where("command = 'buscar' AND status = 'ok'")
    words = {r.request_id: r.operation for r in reqs.collect()}
    lines = defaultdict(list)
    listings = spark.read.parquet(f"{sf001}/listings.parquet")
    for r in search.search_top_n(reqs, listings).collect():
        price = f"{r.price:,}"
        lines[r.request_id].append((r.rank, f"- [{r.property_type.lower().capitalize()} en "
                                            f"{words[r.request_id].lower()} en {r.neighborhood} de "
                                            f"{r.rooms} ambientes: {price} {r.currency}]({r.url})"))
    expected = {rid: (messages.RESULTS_HEADING + "\n\n" + "\n".join(t for _, t in sorted(lines[rid]))
                      if lines.get(rid) else messages.NO_RESULTS) for rid in words}
    got = {r.request_id: r.text for r in messages.render_search_answers(bound, listings).collect()}
    assert got == expected


def test_crawl_frontier_matches_python(spark, folder):
    expected = set()
    for seed in pq.read_table(f"{folder}/raw_pages.parquet").to_pylist():
        if seed["kind"] != "seed":
            continue
        body, url, op = seed["body"], seed["url"], seed["operation"]
        if seed["page"] == 0 and body is not None:
            h1 = re.search(r"<h1[^>]*>(.*?)</h1>", body, re.S)
            if h1:
                d = re.sub(r"[^0-9]", "", re.sub(r"<[^>]*>", "", h1.group(1)))
                if not d or int(d) < 2**31:
                    n = (int(d) if d else 0) // 20 + 1
                    stem = url[:-5] if url.endswith(".html") else url
                    expected |= {(0, op, i, stem + (f"-pagina-{i}" if i > 1 else "") + ".html")
                                 for i in range(1, n + 1)}
        elif seed["page"] == 1 and body is not None:
            links = re.findall(r'<li class="pagination__page"><a[^>]*>(.*?)</a>', body, re.S)
            if len(links) >= 2:
                d = re.sub(r"[^0-9]", "", links[-2])
                n = min(int(d), 99) if d else 0
                expected |= {(1, op, i, url + (f"-pagina-{i}" if i > 1 else ""))
                             for i in range(1, n + 1)}
        elif seed["page"] == 2:
            try:
                total = json.loads(body)["paging"]["total"] if body is not None else None
            except (ValueError, KeyError, TypeError):
                total = None
            m = 1000 if total is None else min(int(total), 1000)
            expected |= {(2, op, o, re.sub(r"([?&]offset=)[^&]*", lambda x: x.group(1) + str(o), url))
                         for o in range(0, m + 1, 50)}
    got = {(r.page, r.operation, r.n, r.url) for r in jobs.crawl_frontier(spark, folder).collect()}
    assert got == expected


def test_argenprop_card_fields_match_regex(spark, sf001):
    failed = {r.seq for r in jobs.quarantine_pages(spark, sf001).collect()}
    expected = {}
    for page in pq.read_table(f"{sf001}/raw_pages.parquet").to_pylist():
        if page["page"] != 1 or page["kind"] != "results" or page["body"] is None \
                or page["seq"] in failed:
            continue
        host = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", page["url"]).group(0)
        cards = re.findall(r'<div class="listing__item">(.*?)</ul>', page["body"], re.S)
        for pos, card in enumerate(cards):
            href = re.search(r'<a href="([^"]*)"', card).group(1)
            price_p = re.search(r'<p class="card__price">(.*?)</p>', card, re.S).group(1)
            if "card__noprice" in price_p:
                price, currency = 0, "ARS"
            else:
                cur = re.search(r'<span class="card__currency">(.*?)</span>', price_p, re.S).group(1)
                currency = "USD" if cur.strip().upper() in ("USD", "U$S", "DOLARES", "DÓLARES") else "ARS"
                own = re.sub(r"<span.*?</span>", "", price_p, flags=re.S)
                price = digits_int(own)
            titles = re.findall(r'<p class="card__title--primary">(.*?)</p>', card, re.S)
            neighborhood = " ".join(titles[-1].split()).split(",")[0]
            expected[(page["seq"], pos)] = (host + href, price, currency, neighborhood)
    got = {(r.seq, r.pos): (r.url, r.price, r.currency, r.neighborhood)
           for r in jobs.argenprop_listings(spark, sf001).collect()}
    assert got == expected
