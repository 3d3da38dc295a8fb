"""Models by their accuracy on held-out listings, and sketches against exact answers."""

import numpy as np
import pandas as pd
import pytest
from hearthgrid.plans.models import estimates
from hearthgrid.plans.models.segments import market_segments
from tests.comparing import connect_duckdb
from tests.made_up import rental, sale, default_surroundings


@pytest.mark.parametrize(
    ("query", "label", "prediction", "most"),
    [
        (estimates.sale_price_model, "price", "predicted_price", 0.35),
        (estimates.rent_model, "price", "predicted_price", 0.5),
        (estimates.rental_area_impute, "known_sq_feet", "predicted_sq_feet", 0.35),
    ],
)
def test_amounts_are_far_closer_than_the_median(
    spark, sample_dir, query, label, prediction, most
):
    rows = query(spark, sample_dir).toPandas()
    held_out = rows[rows.held_out]
    typical = rows[~rows.held_out][label].median()

    def error(guess) -> float:
        return (abs(guess - held_out[label]) / held_out[label]).median()

    assert len(held_out) >= 100 and (rows[prediction] > 0).all()
    assert error(held_out[prediction]) <= most * error(typical)


def test_held_out_rents_and_absurd_features_do_no_harm(spark, tables):
    units = [
        rental(no, 1, sq_feet=str(500 + 10 * no), price=str(1000 + 20 * no))
        for no in range(30)
    ]
    absurd = {
        "sq_feet": "999999999",
        "bedrooms": "-999999999",
        "baths": "999999999",
        "longitude": None,
        "type": None,
    }

    def predictions(held_out_price: str) -> dict:
        recent = [
            rental(100 + day, day, price=held_out_price, **absurd if day == 5 else {})
            for day in (2, 3, 4, 5)
        ]
        rows = estimates.rent_model(
            spark, tables(rental_listings=units + recent)
        ).collect()
        return {row.rental_id: row.predicted_price for row in rows}

    cheap = predictions("100")
    assert cheap == predictions("90000")
    assert len(cheap) == 34 and all(1000 <= price <= 1580 for price in cheap.values())


@pytest.mark.parametrize(
    ("query", "record", "field", "values"),
    [
        (
            estimates.sale_price_model,
            sale,
            "priceunformattedvalue",
            ("300000", "900000"),
        ),
        (estimates.rental_area_impute, rental, "sq_feet", ("500", "2000")),
        (estimates.sale_type_classifier, sale, "building_type", ("House", "Apartment")),
    ],
)
def test_held_out_labels_change_no_prediction(
    spark, tables, query, record, field, values
):
    def predictions(held_out_value: str) -> dict:
        training = [
            record(no, 1, bedrooms=str(1 + no % 2 * 3), **{field: values[no % 2]})
            for no in range(20)
        ]
        held_out = [
            record(no, 2 + no % 4, bedrooms="4", **{field: held_out_value})
            for no in range(100, 160)
        ]
        data_dir = tables(
            **{f"{record.__name__}_listings": training + held_out},
            **default_surroundings(),
        )
        return {row[0]: row[-1] for row in query(spark, data_dir).collect()}

    one, other = map(predictions, values)
    assert one == pytest.approx(other) and len(one) == 80 and len(set(one.values())) > 1


def test_types_are_mostly_right(spark, sample_dir):
    rows = estimates.sale_type_classifier(spark, sample_dir).toPandas()
    held_out = rows[rows.held_out]
    commonest = rows[~rows.held_out].known_type.mode()[0]

    assert rows.predicted_type.isin(estimates.BUILDING_TYPES).all()
    assert (held_out.known_type != held_out.predicted_type).sum() <= 0.2 * (
        held_out.known_type != commonest
    ).sum()


def test_models_cope_with_nothing_or_one_thing_to_learn(spark, tables):
    untrained = tables(sale_listings=[sale(1)], rental_listings=[rental(1)])
    for query in (
        estimates.rent_model,
        estimates.sale_type_classifier,
        estimates.rental_delisting_model,
    ):
        assert [row[-1] for row in query(spark, untrained).collect()] == [None]

    days = range(1, 6)
    uniform = tables(
        sale_listings=[sale(1, day) for day in days],
        rental_listings=[rental(1, day) for day in days],
    )
    assert estimates.rental_area_impute(spark, uniform).first().predicted_sq_feet == 900
    assert (
        estimates.sale_type_classifier(spark, uniform).first().predicted_type == "House"
    )
    assert estimates.rental_delisting_model(
        spark, uniform
    ).first().probability == pytest.approx(0, abs=0.5)
    assert market_segments(spark, uniform).first().segment == 0


def test_segments_are_tight(spark, sample_dir):
    rows = market_segments(spark, sample_dir).toPandas()
    traits = pd.concat(
        [np.log(rows[["price", "sq_feet_in"]]), rows[["bedrooms", "bathrooms"]]], axis=1
    )
    traits = (traits - traits.mean()) / traits.std(ddof=0)
    centres = traits.groupby(rows.segment).mean()
    squares = ((traits.to_numpy()[:, None] - centres.to_numpy()) ** 2).sum(axis=2)

    assert list(centres.index) == list(range(8))
    assert (squares.argmin(axis=1) == rows.segment).mean() >= 0.97
    assert squares[rows.index, rows.segment].sum() <= 0.2 * (traits**2).to_numpy().sum()
