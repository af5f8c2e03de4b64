"""Jobs over a data folder: each reads the stored tables and returns a DataFrame.

Every function takes ``(spark, root)``, where ``root`` holds one Parquet
table per name (``raw_listings.parquet``, ``raw_pages.parquet`` ...), and
returns a lazy DataFrame.  Jobs that write (history load, listings refresh,
answers) write into a fresh folder under the cluster's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import (argenprop, chat_reports, fx, frontier, history, listings, market, meli, messages,
                        search, snapshots, valuation, zonaprop)
from .plans.answers import write_answers
from .plans.history_load import HistoryStore, load_pending_files as _load, mark_loaded as _mark
from .plans.refresh import (ListingsStore, refresh_listings as _refresh,
                            replace_source_snapshot as _replace, write_listings as _write)
from .session import new_run_dir
from .sources import history_files
from .sources.tables import read_table
from .schemas import LISTING_COLUMNS


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# History files and loading

def scan_manifest(spark, root):
    return history_files.scan_manifest(_t(spark, root, "manifest"), _t(spark, root, "load_log"))


def pending_files(spark, root):
    return history_files.pending_files(_t(spark, root, "manifest"), _t(spark, root, "load_log"))


def scan_listing_csv(spark, root):
    return history_files.raw_rows_of(_t(spark, root, "raw_listings"), _t(spark, root, "manifest"))


def mark_loaded(spark, root):
    store = HistoryStore(spark, new_run_dir(spark, "history"))
    return _mark(store, _t(spark, root, "manifest"), _t(spark, root, "load_log"))


def load_pending_files(spark, root, repaired: bool = False):
    store = HistoryStore(spark, new_run_dir(spark, "history"))
    return _load(store, _t(spark, root, "manifest"), _t(spark, root, "load_log"),
                 _t(spark, root, "raw_listings"), repaired=repaired)


def append_history(spark, root):
    store = HistoryStore(spark, new_run_dir(spark, "history"))
    _load(store, _t(spark, root, "manifest"), _t(spark, root, "load_log"),
          _t(spark, root, "raw_listings"))
    return store.history(_t(spark, root, "history"))


# History cleaning

def filter_scope(spark, root):
    return history.filter_scope(_t(spark, root, "raw_listings")).select(
        "id", "file_name", "l3", "price", "currency", "property_type", "operation_type")


def cast_history(spark, root):
    return history.cast_history(_t(spark, root, "raw_listings"))


def project_history(spark, root):
    return history.project_history(_t(spark, root, "raw_listings"))


def flatten_description(spark, root):
    return history.flatten_description(_t(spark, root, "raw_listings")).select(
        "id", "title", "description")


def impute_surface(spark, root):
    return history.impute_surface(_t(spark, root, "raw_listings"))


def impute_bathrooms(spark, root):
    return history.impute_bathrooms(_t(spark, root, "raw_listings"))


def impute_rooms(spark, root):
    return history.impute_rooms(_t(spark, root, "raw_listings"))


def bedrooms_from_rooms(spark, root):
    return history.bedrooms_from_rooms(_t(spark, root, "raw_listings"))


def impute_bedrooms(spark, root):
    return history.impute_bedrooms(_t(spark, root, "raw_listings"))


def drop_incomplete(spark, root):
    rows = history.typed_history_rows(_t(spark, root, "raw_listings"))
    return history.drop_incomplete(rows)


def clean_history(spark, root):
    return history.clean_history(_t(spark, root, "raw_listings"))


def clean_history_repaired(spark, root):
    return history.clean_history(_t(spark, root, "raw_listings"), repaired=True)


def history_load_audit(spark, root):
    return history.history_load_audit(_t(spark, root, "manifest"), _t(spark, root, "raw_listings"))


def history_duplicate_loads(spark, root):
    return history.history_duplicate_loads(_t(spark, root, "history"))


def neighborhood_price_stats(spark, root):
    return history.neighborhood_price_stats(_t(spark, root, "history"))


def price_quantiles_approx(spark, root):
    return history.price_quantiles_approx(_t(spark, root, "history"))


# Portal pages

def normalize_numbers(spark, root):
    return listings.texts_read_as_numbers(_t(spark, root, "raw_pages"))


def normalize_currency(spark, root):
    return listings.normalize_currency(_t(spark, root, "raw_pages"),
                                       _t(spark, root, "search_requests"))


def normalize_operation(spark, root):
    return listings.normalize_operation(_t(spark, root, "raw_pages"),
                                        _t(spark, root, "raw_listings"))


def normalize_property_type(spark, root):
    return listings.normalize_property_type(_t(spark, root, "raw_pages"),
                                            _t(spark, root, "raw_listings"))


def conform_listing(spark, root):
    return listings.extracted_listings(_t(spark, root, "raw_pages")).select(*LISTING_COLUMNS)


def zonaprop_postings(spark, root):
    return zonaprop.postings(_t(spark, root, "raw_pages"))


def zonaprop_prices(spark, root):
    return zonaprop.prices(_t(spark, root, "raw_pages"))


def zonaprop_features(spark, root):
    return zonaprop.features(_t(spark, root, "raw_pages"))


def zonaprop_listings(spark, root):
    return zonaprop.listings(_t(spark, root, "raw_pages"))


def argenprop_cards(spark, root):
    return argenprop.cards(_t(spark, root, "raw_pages"))


def argenprop_listings(spark, root):
    return argenprop.listings(_t(spark, root, "raw_pages"))


def argenprop_type_repaired(spark, root):
    return argenprop.listings(_t(spark, root, "raw_pages"), type_from_url=True)


def argenprop_features(spark, root):
    return argenprop.features(_t(spark, root, "raw_pages"))


def meli_result_ids(spark, root):
    return meli.result_ids(_t(spark, root, "raw_pages"))


def meli_ok_items(spark, root):
    return meli.ok_items(_t(spark, root, "raw_pages"))


def meli_listings(spark, root):
    return meli.listings(_t(spark, root, "raw_pages"))


def meli_attributes(spark, root):
    return meli.attributes(_t(spark, root, "raw_pages"))


def meli_id_batches(spark, root):
    return meli.id_batches(_t(spark, root, "raw_pages"))


def quarantine_pages(spark, root):
    path = new_run_dir(spark, "listings") + "/page_rejects"
    rejects = listings.quarantine_pages(_t(spark, root, "raw_pages"))
    rejects.withColumn("rejected_at", F.localtimestamp()).write.mode("append").parquet(path)
    schema = "seq bigint, page int, kind string, url string, reason string"
    return spark.read.schema(schema).parquet(path)


def dedup_by_url(spark, root):
    return listings.dedup_by_url(listings.extracted_listings(_t(spark, root, "raw_pages")))


def refresh_run_summary(spark, root):
    return listings.refresh_run_summary(_t(spark, root, "raw_pages"))


def zonaprop_frontier(spark, root):
    return frontier.zonaprop_frontier(_t(spark, root, "raw_pages"))


def argenprop_frontier(spark, root):
    return frontier.argenprop_frontier(_t(spark, root, "raw_pages"))


def meli_frontier(spark, root):
    return frontier.meli_frontier(_t(spark, root, "raw_pages"))


def crawl_frontier(spark, root):
    return frontier.crawl_frontier(_t(spark, root, "raw_pages"))


# Listings store

def _listings_store(spark, root) -> ListingsStore:
    store = ListingsStore(spark, new_run_dir(spark, "listings"))
    store.seed(_t(spark, root, "listings"))
    return store


def write_listings(spark, root):
    store = ListingsStore(spark, new_run_dir(spark, "listings"))
    rows = listings.dedup_by_url(listings.extracted_listings(_t(spark, root, "raw_pages")))
    _write(store, rows)
    return store.table()


def replace_source_snapshot(spark, root, operation: str = "SALE", portal: int = 0,
                            allow_empty: bool = False):
    store = _listings_store(spark, root)
    rows = listings.dedup_by_url(listings.extracted_listings(_t(spark, root, "raw_pages")))
    return _replace(store, rows, operation, portal, allow_empty)


def refresh_listings(spark, root):
    store = _listings_store(spark, root)
    return _refresh(store, _t(spark, root, "raw_pages"))


def listings_snapshot_diff(spark, root):
    old = _t(spark, root, "listings")
    new = refresh_listings(spark, root)
    return listings.listings_snapshot_diff(old, new)


def distinct_listings_approx(spark, root):
    return listings.distinct_listings_approx(_t(spark, root, "listings"))


def live_market_summary(spark, root):
    return listings.live_market_summary(_t(spark, root, "listings"))


def listing_address_groups(spark, root):
    return listings.listing_address_groups(_t(spark, root, "listings"))


# Search

def search_listings(spark, root, operacion: str = "venta", ubicacion: str | None = "Villa Aurora",
                    ambientes=None, precio=None, moneda=None, tipo=None):
    return search.search_listings(_t(spark, root, "listings"), operacion, ubicacion, ambientes,
                                  precio, moneda, tipo)


def search_top_n(spark, root):
    return search.search_top_n(_t(spark, root, "search_requests"), _t(spark, root, "listings"))


def batch_search(spark, root):
    return search.batch_search(_t(spark, root, "search_requests"), _t(spark, root, "listings"))


def search_hit_rate(spark, root):
    return search.search_hit_rate(_t(spark, root, "search_requests"), _t(spark, root, "listings"))


# Valuation and rates

def extract_fx_rate(spark, root):
    return fx.extract_fx_rate(_t(spark, root, "fx_quotes"))


def fx_rate_asof(spark, root):
    return fx.fx_rate_asof(_t(spark, root, "updates"), _t(spark, root, "fx_quotes"))


def _rate(spark, root):
    return fx.latest_rate(_t(spark, root, "fx_quotes"))


def select_comparables(spark, root):
    return valuation.select_comparables(_t(spark, root, "valuation_requests"),
                                        _t(spark, root, "history"))


def avg_price_by_currency(spark, root):
    return valuation.avg_price_by_currency(_t(spark, root, "valuation_requests"),
                                           _t(spark, root, "history"))


def convert_to_ars(spark, root):
    return valuation.convert_to_ars(avg_price_by_currency(spark, root), _rate(spark, root))


def estimate_value(spark, root):
    return valuation.estimate_value(_t(spark, root, "valuation_requests"),
                                    _t(spark, root, "history"), _rate(spark, root))


def batch_valuation(spark, root):
    return valuation.batch_valuation(_t(spark, root, "valuation_requests"),
                                     _t(spark, root, "history"), _rate(spark, root))


def estimate_value_repaired(spark, root):
    return valuation.batch_valuation(_t(spark, root, "valuation_requests"),
                                     _t(spark, root, "history"), _rate(spark, root),
                                     repaired=True)


def valuation_by_neighborhood(spark, root):
    return valuation.valuation_by_neighborhood(_t(spark, root, "history"), _rate(spark, root))


# Chat requests

def extract_messages(spark, root):
    return messages.extract_messages(_t(spark, root, "updates")).select(
        "request_id", "chat_id", "text")


def messages_to_requests(spark, root):
    return messages.messages_to_requests(messages.extract_messages(_t(spark, root, "updates")))


def bind_request_args(spark, root):
    msgs = messages.extract_messages(_t(spark, root, "updates"))
    return messages.bind_request_args(messages.messages_to_requests(msgs))


def render_search_answers(spark, root):
    return messages.render_search_answers(bind_request_args(spark, root),
                                          _t(spark, root, "listings"))


def render_estimate_answers(spark, root):
    return messages.render_estimate_answers(bind_request_args(spark, root),
                                            _t(spark, root, "history"), _rate(spark, root))


def answer_messages(spark, root):
    return write_answers(spark, new_run_dir(spark, "answers") + "/answers",
                         _t(spark, root, "updates"), _t(spark, root, "listings"),
                         _t(spark, root, "history"), _rate(spark, root))


def price_model(spark, root):
    from .operators.price_model import predict_requests
    return predict_requests(_t(spark, root, "history"), _t(spark, root, "valuation_requests"))


def stale_listings(spark: SparkSession, root: str) -> DataFrame:
    """Live listings that the last three refreshes of their portal and operation have not seen."""
    return snapshots.stale_listings(_t(spark, root, "listings"), _t(spark, root, "listing_snapshots"))


def listing_price_history(spark: SparkSession, root: str) -> DataFrame:
    """When each listing was online, at which price, and how the price changed."""
    return snapshots.listing_price_history(_t(spark, root, "listing_snapshots"))


def value_live_listings(spark: SparkSession, root: str) -> DataFrame:
    """Live sale listings with their asking price against an estimate from past sales."""
    return market.value_live_listings(_t(spark, root, "listings"), _t(spark, root, "history"), _rate(spark, root))


def valuation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How far the mean of earlier comparable sales misses real prices."""
    return market.valuation_backtest(_t(spark, root, "history"))


def request_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How many messages of each chat and day become requests, answers and finds."""
    return chat_reports.request_funnel(_t(spark, root, "updates"), _t(spark, root, "listings"),
                                       _t(spark, root, "history"), _rate(spark, root))


def new_listing_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Listings that a refresh adds, for each chat whose latest search they match."""
    return chat_reports.new_listing_alerts(_t(spark, root, "updates"), _t(spark, root, "listings"),
                                           refresh_listings(spark, root))


def time_on_market(spark: SparkSession, root: str) -> DataFrame:
    """The share of listings still online after each number of refreshes."""
    return snapshots.time_on_market(_t(spark, root, "listing_snapshots"), _t(spark, root, "listings"))


def sale_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sale prices per m² of each neighborhood, whatever mix of dwellings was sold."""
    return market.sale_price_index(_t(spark, root, "history"))


def rental_yield(spark: SparkSession, root: str) -> DataFrame:
    """What each live sale listing would earn in rent a year, as a share of its price."""
    return market.rental_yield(_t(spark, root, "listings"), _rate(spark, root))
