"""Per-listing predictions. The newest listings are held out, so accuracy can be evaluated from each output."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, concat, isnull, lead, when

from hearthgrid.feeds import RENTAL, SALE
from hearthgrid.functions.dates import next_load_date, scrape_day_filter
from hearthgrid.functions.prices import MIN_RENT, MIN_SALE_PRICE
from hearthgrid.functions.rental_fields import UTILITIES
from hearthgrid.functions.sphere import POINT_COLUMNS
from hearthgrid.operators.learning import (
    TOWN,
    Features,
    log_ratio,
    predict_amount,
    predict_probability,
    predict_class,
)
from hearthgrid.operators.routes import Route
from hearthgrid.plans.feeds.listings import Listings
from hearthgrid.plans.surroundings.inputs import prepare_enrichment, read_surroundings

HELD_OUT_LOADS = 4
LEAST_AREA, MOST_AREA = 100, 10_000
BUILDING_TYPES = ("House", "Apartment", "Row / Townhouse", "Duplex", "Mobile Home")
PRICED_ROUTES = (
    Route("downtown", "CAR"),
    Route("downtown", "WALK, TRANSIT"),
    Route("work", "CAR"),
)

HOME_FEATURES = (
    "bedrooms_above",
    "bedrooms_below",
    "bathrooms",
    "stories",
    "parking_spaces",
    "ownership_type",
)
UNIT_FEATURES = ("listing_type", "bedrooms", "den", "baths", "garage_size", *UTILITIES)


def _area_log_ratio() -> Column:
    return log_ratio("sq_feet_in", typical=1000, least=LEAST_AREA, most=MOST_AREA)


def _rent_log_ratio() -> Column:
    return log_ratio("price", typical=1500, least=MIN_RENT, most=100 * MIN_RENT)


def _type_bedrooms_key() -> Column:
    return concat("listing_type", col("bedrooms").cast("string"))


def _area_fallback_category() -> Column:
    """Use listing type and bedroom count as a proxy when floor area is unknown."""
    return when(_area_log_ratio().isNull(), _type_bedrooms_key())


def _build_labeled_dataset(
    listings: Listings, label: Column, *columns: str
) -> DataFrame:
    """Return the latest accepted record for each listing, with its `label` and the `held_out` and `trains` split flags.

    A labeled listing is held out if it first appeared in the last `HELD_OUT_LOADS` loads.
    """
    listing_window = Window.partitionBy(listings.feed.key)
    is_recent = bool_and(scrape_day_filter(listings.loads[-HELD_OUT_LOADS:])).over(
        listing_window
    )
    observations = listings.accepted().select(
        listings.feed.key,
        *columns,
        label.alias("label"),
        (label.isNotNull() & is_recent).alias("held_out"),
        (label.isNotNull() & ~is_recent).alias("trains"),
        (col("scrape_day") == F.max("scrape_day").over(listing_window)).alias(
            "is_latest"
        ),
    )
    return observations.filter("is_latest").drop("is_latest")


def _format_predictions(
    predictions: DataFrame, key: str, label_name: str, prediction_name: str
) -> DataFrame:
    return predictions.select(key, "held_out", "label", "prediction").toDF(
        key, "held_out", label_name, prediction_name
    )


def _rent_features() -> Features:
    return Features(
        numbers=[_area_log_ratio()],
        categories=[*UNIT_FEATURES, _area_fallback_category()],
    )


def predict_delisting_probabilities(
    accepted: DataFrame, loads: Sequence[date]
) -> DataFrame:
    """Return the probability of delisting by the next load and the actual outcome (`gone`) per rental and held-out day.

    Underpriced units delist sooner, so an intermediate rent model estimates each unit's markup over its expected rent.
    Both models are trained only on the earlier loads.
    """
    is_training = scrape_day_filter(loads[:-HELD_OUT_LOADS])
    next_seen_day = lead("scrape_day").over(
        Window.partitionBy("rental_id").orderBy("scrape_day")
    )
    is_delisted = when(
        ~scrape_day_filter(loads[-1:]), ~next_seen_day.eqNullSafe(next_load_date(loads))
    )
    feature_columns = ["price", "rented", "sq_feet_in", *UNIT_FEATURES, *POINT_COLUMNS]
    observations = accepted.select(
        "rental_id", "scrape_day", *feature_columns, is_delisted.alias("gone")
    )

    rent_dataset = observations.withColumn(
        "trains", is_training & (col("price") >= MIN_RENT)
    )
    # A unit appears on many days, so a finer spatial grid would leak its own rent into its expected rent.
    rent_predictions = predict_amount(
        rent_dataset, "price", _rent_features(), place_scales=[TOWN]
    )
    with_markup = rent_predictions.withColumns(
        {"markup": col("price") / col("prediction"), "trains": is_training}
    )

    markup = log_ratio("markup", typical=1, least=0.5, most=2)
    features = Features(numbers=[markup], categories=["rented", "listing_type"])
    predictions = predict_probability(with_markup.drop("prediction"), "gone", features)
    held_out = predictions.filter(~is_training).withColumnRenamed(
        "prediction", "probability"
    )
    return held_out.select("rental_id", "scrape_day", "gone", "probability")


def sale_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each home's asking price from its features and surroundings, to identify underpriced listings.

    Uses the latest record for each home. Homes first listed in the last few loads are held out of training.
    """
    sales = Listings(spark, data_dir, SALE)
    price = col("price")
    feature_columns = [
        "sq_feet_in",
        "listing_type",
        "bedrooms",
        *HOME_FEATURES,
        *POINT_COLUMNS,
    ]
    homes, enricher = prepare_enrichment(
        lambda: _build_labeled_dataset(sales, price, *feature_columns).filter(
            col("label") >= MIN_SALE_PRICE
        ),
        read_surroundings(spark, data_dir),
        PRICED_ROUTES,
    )
    commute_columns = [route.band_column for route in PRICED_ROUTES]
    features = Features(
        numbers=[
            _area_log_ratio(),
            log_ratio("m_to_grocery", typical=500, least=10, most=20_000),
        ],
        categories=[
            "listing_type",
            *HOME_FEATURES,
            _area_fallback_category(),
            "flood_risk",
            *commute_columns,
        ],
    )
    flags = [flag for route in PRICED_ROUTES for flag in route.flag_columns]
    predictions = predict_amount(enricher.enrich(homes).drop(*flags), "label", features)
    return _format_predictions(predictions, SALE.key, "price", "predicted_price")


def rent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each unit's rent from its features and location, to benchmark its asking rent.

    Uses the latest record for each unit. Units first listed in the last few loads are held out of training.
    """
    units = _build_labeled_dataset(
        Listings(spark, data_dir, RENTAL),
        col("price"),
        "sq_feet_in",
        *UNIT_FEATURES,
        *POINT_COLUMNS,
    )
    predictions = predict_amount(
        units.filter(col("label") >= MIN_RENT), "label", _rent_features()
    )
    return _format_predictions(predictions, RENTAL.key, "price", "predicted_price")


def rental_area_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a predicted floor area for every rental, alongside the reported area where it is within the valid range.

    The prediction uses rooms, type, rent and location. The unit's own area text is never used as a feature.
    """
    valid_area = when(
        col("sq_feet_in").between(LEAST_AREA, MOST_AREA), col("sq_feet_in")
    )
    units = _build_labeled_dataset(
        Listings(spark, data_dir, RENTAL),
        valid_area,
        "price",
        *UNIT_FEATURES,
        *POINT_COLUMNS,
    )
    features = Features(
        numbers=[_rent_log_ratio()], categories=[*UNIT_FEATURES, _type_bedrooms_key()]
    )
    return _format_predictions(
        predict_amount(units, "label", features),
        RENTAL.key,
        "known_sq_feet",
        "predicted_sq_feet",
    )


def sale_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sale's building type from its description and features, since many listings omit it.

    Searches filter on the type, so they exclude homes where it is missing.
    """
    categorical_columns = [*HOME_FEATURES, "parking", "amenities"]
    known_type = when(col("listing_type").isin(*BUILDING_TYPES), col("listing_type"))
    feature_columns = [
        "listing_description",
        "price",
        "sq_feet_in",
        "lot_size",
        *categorical_columns,
    ]
    features = Features(
        numbers=[
            _area_log_ratio(),
            log_ratio(
                "price",
                typical=400_000,
                least=MIN_SALE_PRICE,
                most=1000 * MIN_SALE_PRICE,
            ),
        ],
        categories=[*categorical_columns, isnull("lot_size")],
        text="listing_description",
        slots=4096,
    )
    homes = _build_labeled_dataset(
        Listings(spark, data_dir, SALE), known_type, *feature_columns
    )
    return _format_predictions(
        predict_class(homes, "label", BUILDING_TYPES, features),
        SALE.key,
        "known_type",
        "predicted_type",
    )


def rental_delisting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent rental is delisted by the next load, to help renters prioritise."""
    rentals = Listings(spark, data_dir, RENTAL)
    return predict_delisting_probabilities(rentals.accepted(), rentals.loads)
