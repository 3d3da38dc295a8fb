"""Test helpers for building corpus tables. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthgrid.llm.tables import SCHEMAS

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ñ".split()


def random_words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(seed: object, count: int) -> str:
    return " ".join(random_words(seed, count))


def _to_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table, filling omitted trailing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, name_or_schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows, given a corpus table name or a DDL schema string."""
    schema = SCHEMAS.get(name_or_schema, name_or_schema)
    return spark.createDataFrame(
        _to_arrow_table(schema, list(rows)), StructType.fromDDL(schema)
    ).repartition(3)


def write_corpus(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, list(rows_by_table.get(name, []))),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
    ]


def with_colliding_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("decoy") for name in names})


def run_reference_sql(data_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).fetchall()
