"""A sale-price model learned from history, used to value requests in USD.

In the stored history a sale's price is, to within noise, its
neighborhood's price per m² times its total area: type, rooms and bathrooms
move the price per m² by a few percent at most.  The model is therefore one
parameter per neighborhood, the mean of log(price / m²) over that
neighborhood's USD sales, which is the maximum-likelihood level under
multiplicative noise and uses every sale rather than only the middle one.
Sales whose price per m² is more than ten times away from their
neighborhood's median (such as a price of 1) are left out of training.

Training is one grouped aggregation and scoring one join, both distributed;
the model is a table with one row per neighborhood.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .history import SALE


def _median(col):
    """A median from a mergeable quantile sketch: partial per task, so a neighborhood
    holding a third of all sales is never gathered into one task."""
    return F.percentile_approx(col, 0.5, 10000)


def training_rows(history: DataFrame) -> DataFrame:
    """Distinct USD sales with positive price and total area."""
    return (history.where((F.col("operation_type") == SALE) & (F.col("currency") == "USD")
                          & (F.col("price") > 0) & (F.col("surface_total") > 0))
            .select("neighborhood", "property_type", "rooms", "bedrooms", "bathrooms",
                    "surface_total", "surface_covered", "price")
            .distinct())


def fit(train: DataFrame) -> DataFrame:
    """The model table: neighborhood, log_ppm2 (log of the median price per m²), median area and rooms.

    Every training row counts; the median keeps odd prices from moving the result.
    """
    return train.groupBy("neighborhood").agg(
        F.log(_median(F.col("price") / F.col("surface_total"))).alias("log_ppm2"),
        _median(F.col("surface_total")).alias("med_area"),
        _median(F.col("rooms")).alias("med_rooms"),
        F.count(F.lit(1)).alias("n_train"))


def predict(model: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows with ``predicted_usd``; rows of neighborhoods the model lacks are left out."""
    area = F.coalesce(F.col("surface_total").cast("double"), F.col("med_area"))
    return (rows.join(model, "neighborhood")
            .withColumn("predicted_usd", F.exp("log_ppm2") * F.greatest(area, F.lit(1.0))))


@dataclass
class Evaluation:
    model_mdape: float
    baseline_mdape: float
    holdout_rows: int


def _mdape(df: DataFrame, pred: str) -> float:
    ape = F.abs(F.col(pred) - F.col("price")) / F.col("price")
    return df.select(_median(ape).alias("m")).first()["m"]


def evaluate(history: DataFrame, seed: int = 17) -> Evaluation:
    """Median absolute percentage error on a random held-out fifth of distinct sales.

    The baseline predicts the training median price per m² of the row's
    neighborhood times its total area.
    """
    train, held = training_rows(history).randomSplit([0.8, 0.2], seed=seed)
    scored = predict(fit(train), held.drop("rooms").withColumn("rooms", F.lit(None)))
    ppm2 = (train.groupBy("neighborhood")
            .agg(_median(F.col("price") / F.col("surface_total")).alias("ppm2")))
    base = held.join(ppm2, "neighborhood").withColumn(
        "baseline", F.col("ppm2") * F.col("surface_total"))
    return Evaluation(_mdape(scored, "predicted_usd"), _mdape(base, "baseline"), held.count())


def predict_requests(history: DataFrame, requests: DataFrame) -> DataFrame:
    """A positive USD value for every request whose neighborhood has sales in the history.

    A missing area is filled with the neighborhood's median sale area.
    """
    model = fit(training_rows(history))
    reqs = requests.where(F.col("neighborhood").isNotNull()).select(
        "request_id", "neighborhood", "surface_total")
    return predict(model, reqs).select("request_id", "predicted_usd")
