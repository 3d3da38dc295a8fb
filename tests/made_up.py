"""Test data builders. All listings, addresses, stores and geometries are synthetic."""

import io
import json
import uuid
import zipfile
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthgrid.sources.tables import SCHEMAS


def march(day: int) -> date:
    return date(2024, 3, day)


def _page_metadata(day: int, area: int, page: int, late: timedelta) -> dict:
    landed_at = datetime.combine(march(day), time(1, 15)) + late
    return {
        "scrape_day": march(day),
        "area_id": area,
        "page_no": page,
        "landed_at": landed_at,
    }


def sale(
    listing_id: int | None,
    day: int = 10,
    area: int = 1,
    page: int = 0,
    late=timedelta(),
    **changes,
) -> dict:
    """Build a raw sale record that passes the commuter search's property filters. `changes` overrides leaf fields."""
    building = {
        "storiestotal": "2",
        "bedrooms": "3 + 1",
        "bathroomtotal": "2",
        "sizeinterior": "1200 sqft",
    }
    address = {
        "addresstext": f"{listing_id} Sample Street",
        "longitude": "-114.07",
        "latitude": "51.046",
    }
    property_fields = {
        "priceunformattedvalue": "400000",
        "parkingtype": "Attached Garage",
        "parkingspacetotal": "2",
    }
    for fields in (building, address, property_fields):
        fields |= {name: changes.pop(name) for name in fields.keys() & changes.keys()}
    return {
        "id": listing_id,
        "mlsnumber": f"T{listing_id}"[:8],
        "publicremarks": "A made-up home.",
        "building": building | {"type": changes.pop("building_type", "House")},
        "property": property_fields
        | {"address": address, "type": changes.pop("property_type", "Single Family")},
        "postalcode": "ZZA001",
        "relativedetailsurl": f"/homes/{listing_id}",
        "inserteddateutc": "638400000000000000",
        **_page_metadata(day, area, page, late),
        **changes,
    }


def rental(
    ad_id: int | None,
    day: int = 10,
    area: int = 1,
    page: int = 0,
    late=timedelta(),
    **changes,
) -> dict:
    """Build a raw rental record that passes the rental search's property filters."""
    return {
        "id": ad_id,
        "userid": 7,
        "link": f"/rentals/{ad_id}",
        "title": "A made-up rental",
        "type": "House",
        "location": "Sampleton",
        "sq_feet": "900",
        "availability": "Immediate",
        "smoking": "Non-Smoking",
        "garage_size": "single",
        "bedrooms": "3",
        "den": "No",
        "baths": "2",
        "dogs": True,
        "longitude": -114.07,
        "latitude": 51.046,
        "price": "2000",
        "rented": "Not-Rented",
        **_page_metadata(day, area, page, late),
        **changes,
    }


def rectangle(
    west: float, south: float, east: float, north: float
) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def polygon(*rings: list) -> str:
    return json.dumps({"type": "Polygon", "coordinates": rings})


def multipolygon(*polygons: list) -> str:
    return json.dumps({"type": "MultiPolygon", "coordinates": polygons})


def make_band(place: str, mode: str, cutoff: int, shape: str | None) -> dict:
    return {
        "place_name": place,
        "commute_mode": mode,
        "cutoff_time": cutoff,
        "shape": shape,
    }


def flood(
    *shapes: str | None, return_period: int = 100, first_id: int = 1
) -> list[dict]:
    features = enumerate(shapes, first_id)
    return [
        {"feature_id": feature_id, "return_period": return_period, "shape": shape}
        for feature_id, shape in features
    ]


def make_store_response(
    *stores: tuple | None, ne: str = "51.1,-114.0", sw: str = "51.0,-114.1"
) -> dict:
    """Build a store search response from (name, longitude, latitude) tuples."""
    results = [
        store
        and {
            "name": store[0],
            "geocodes": {"main": {"longitude": store[1], "latitude": store[2]}},
        }
        for store in stores
    ]
    return {"ne_corner": ne, "sw_corner": sw, "results": results}


def default_surroundings() -> dict[str, list[dict]]:
    """Build geospatial rows so the default listings match the family searches, outside flood zones and near one store."""
    isochrone = polygon(rectangle(-114.1, 51.0, -114.0, 51.1))
    routes = [
        ("work", "CAR", 30),
        ("relative_a", "CAR", 40),
        ("downtown", "WALK, TRANSIT", 40),
    ]
    return {
        "isochrones": [make_band(*route, isochrone) for route in routes],
        "flood_features": flood(polygon(rectangle(-114.03, 51.0, -114.01, 51.1)))
        + flood(
            polygon(rectangle(-114.02, 51.0, -114.01, 51.1)),
            return_period=20,
            first_id=2,
        ),
        "store_responses": [make_store_response(("Corner Shop", -114.07, 51.047))],
    }


def zipped(
    member_name: str, content: bytes, compression: int = zipfile.ZIP_LZMA
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        archive.writestr(member_name, content)
    return buffer.getvalue()


def make_archived_page(
    number: int, content: bytes, day: int = 1, feed: str = "rental"
) -> dict:
    """Build a page archive row whose ZIP file stores `content` under the expected member name."""
    stem = f"{feed}_{march(day)}_{'page' if feed == 'rental' else 'maxprice'}_{number}"
    return {
        "file_path": f"area_1/{feed}/{march(day)}/{stem}.zip",
        "landed_at": datetime.combine(march(day), time(2)),
        "content": zipped(f"{stem}.json", content),
    }


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


def append_table_file(folder: str | Path, name: str, rows: list[dict]) -> None:
    """Append `rows` to a table as a new Parquet file."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(exist_ok=True)
    # Streaming queries ignore hidden files, so writing to one and renaming it prevents partial reads.
    pq.write_table(_to_arrow_table(name, rows), table_dir / ".draft")
    (table_dir / ".draft").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def write_tables(folder: Path, base: str | None = None, **rows: list[dict]) -> str:
    """Write every input table, appending the given rows to those from the optional `base` directory."""
    for name in SCHEMAS:
        append_table_file(
            folder, name, (read_rows(base, name) if base else []) + rows.get(name, [])
        )
    return str(folder)
